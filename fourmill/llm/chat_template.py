"""Chat template for serializing conversation turns to text and parsing them back."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_replace, when

from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters. Stripped of surrounding whitespace, they form the control strings.

    ``roles`` lists each role with its opening and closing delimiter. Any other role name is written
    between the first two delimiters of ``other``. ``reserved`` lists additional control strings.

    Within a text or role, a backslash is inserted after the first character of each control string
    and backslashes are doubled. This prevents delimiter injection, and ``unescape`` restores the
    original text exactly.
    """

    start: str = "<s>\n"
    roles: tuple[tuple[str, str, str], ...] = (
        (SYSTEM, "<<SYS>>\n", "\n<</SYS>>\n"),
        (USER, "[INST] ", " [/INST]\n"),
        (ASSISTANT, "[ANSWER] ", "</s>\n"),
    )
    other: tuple[str, str, str] = ("[ROLE] ", " [TURN] ", " [/TURN]\n")
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        controls = self.controls
        if any(
            len(control) < 2 or re.search(r"[\\\s]", control) for control in controls
        ):
            raise ValueError(
                "a control string has two characters or more, and no space or \\"
            )
        for a, b in product(controls, controls):
            if any(b.startswith(a[offset:]) for offset in range(1, len(a))):
                raise ValueError(f"the end of {a} could be taken for the start of {b}")
        openings = [opening for _, opening, _ in self.roles] + [self.other[0]]
        if any(a.startswith(b) for a, b in permutations(openings, 2)):
            raise ValueError("no opening mark may begin with another")

    @property
    def controls(self) -> list[str]:
        """The control strings, which must not appear unescaped in a turn's text."""
        delimiters = [delim for _, *pair in self.roles for delim in pair] + [
            *self.other,
            *self.reserved,
        ]
        return sorted(
            {delim.strip() for delim in delimiters + [self.start] * bool(self.start)}
        )

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes, treating null as an empty string."""
        patterns = (f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls)
        return regexp_replace(
            coalesce(text, lit("")), "|".join([r"\\", *patterns]), r"$0\\"
        )

    def marks(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing delimiters for a role, treating a null role as empty."""
        role_prefix, role_suffix, closing = map(lit, self.other)
        opening = concat(role_prefix, self.escape(role), role_suffix)
        for name, role_opening, role_closing in self.roles:
            opening = when(role == name, role_opening).otherwise(opening)
            closing = when(role == name, role_closing).otherwise(closing)
        return opening, closing

    def parse(self, window: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn in a formatted window."""
        pos = len(self.start)
        while pos < len(window):
            role, pos, closing = self._open(window, pos)
            end = window.index(closing, pos)
            yield role, unescape(window[pos:end])
            pos = end + len(closing)

    def _open(self, window: str, pos: int) -> tuple[str, int, str]:
        for role, opening, closing in self.roles:
            if window.startswith(opening, pos):
                return role, pos + len(opening), closing
        role_prefix, role_suffix, closing = self.other
        if not window.startswith(role_prefix, pos):
            raise ValueError(f"no turn starts at {window[pos : pos + 40]!r}")
        end = window.index(role_suffix, pos + len(role_prefix))
        return (
            unescape(window[pos + len(role_prefix) : end]),
            end + len(role_suffix),
            closing,
        )


def unescape(text: str) -> str:
    """Undo ``ChatTemplate.escape``."""
    return _ESCAPED.sub(r"\1", text)
