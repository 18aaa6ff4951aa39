"""Tests for splitting conversations into chat windows. All turns are synthetic."""

import hashlib
import os
import random
from itertools import groupby
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fourmill.llm import plans
from fourmill.llm.chat_audit import digest_conversations
from fourmill.llm.chat_template import ChatTemplate, unescape
from fourmill.llm.chat_windows import WindowBudget, choose_spans, format_conversations
from fourmill.llm.token_counts import Vocabulary
from fourmill.sources.scratch import materialize
from fourmill.sources.tables import create_local_df
from tests.llm.support import make_random_words
from tests.support import rows

TEMPLATE = ChatTemplate()
CHATML_TEMPLATE = ChatTemplate(
    start="",
    roles=tuple(
        (role, f"<|im_start|>{role}\n", "<|im_end|>\n")
        for role in ("system", "assistant")
    ),
    other=("<|im_other|>", "<|im_text|>", "<|im_end|>\n"),
    reserved=("<|im_start|>",),
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


def make_conversations_df(spark, turns):
    return create_local_df(spark, turns, plans.SCHEMAS["conversations"]).repartition(
        3, "text"
    )


def sort_turns(turns):
    """Return each conversation's (role, text) pairs in the expected output order."""
    normalized = [
        (c, n is None, n or 0, role or "", text or "")
        for c, n, role, text in turns
        if c
    ]
    return {
        c: [row[3:] for row in group]
        for c, group in groupby(sorted(normalized), lambda row: row[0])
    }


def reference_digests(turns):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id, messages in sort_turns(turns).items():
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), sha256(transcript), len(loss_text), sha256(
            loss_text
        )


def reference_spans(costs, is_answer, start, capacity, budget):
    while start < len(costs):
        stop = next(
            (n + 1 for n in range(start, len(costs)) if is_answer[n]), len(costs)
        )
        required = (
            sum(costs[start:stop])
            if sum(costs[start:stop]) <= capacity
            else costs[start]
        )
        history_start = start
        end = start + 1
        history_budget = min(budget.history_tokens, capacity - required)
        while history_start > max(start - budget.history_turns, 0):
            if sum(costs[history_start - 1 : start]) > history_budget:
                break
            history_start -= 1
        while end < len(costs) and sum(costs[history_start : end + 1]) <= capacity:
            end += 1
        while end < len(costs) and any(is_answer[start:end]) and not is_answer[end - 1]:
            end -= 1
        yield history_start, start, end
        start = end


@settings(max_examples=300, deadline=None, database=None)
@given(
    turns=st.lists(st.tuples(st.integers(1, 30), st.booleans()), max_size=30),
    start=st.integers(0, 3),
    capacity=st.integers(1, 80),
    history_limits=st.tuples(st.integers(0, 40), st.integers(0, 5)),
)
def test_prefix_sum_spans_match_reference(turns, start, capacity, history_limits):
    args = (
        [c for c, _ in turns],
        [a for _, a in turns],
        start,
        capacity,
        WindowBudget(99, *history_limits),
    )
    assert list(choose_spans(*args)) == list(reference_spans(*args))


def test_windows_keep_system_turn_and_mask_repeated_answer(spark, vocabulary):
    messages = [("system", "Be brief"), ("user", "One"), ("assistant", "1 </s>")]
    messages += [
        ("user", "Two"),
        ("assistant", "2"),
        ("user", "Three"),
        ("assistant", "3"),
    ]
    turns_df = make_conversations_df(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)]
    )
    first, second = rows(
        format_conversations(turns_df, vocabulary, WindowBudget(80, 40, 1))
    )
    system = "<s>\n<<SYS>>\nBe brief\n<</SYS>>\n"
    second_exchange = "[INST] Two [/INST]\n[ANSWER] 2</s>\n"
    assert (
        first[6]
        == system + "[INST] One [/INST]\n[ANSWER] 1 <\\/s></s>\n" + second_exchange
    )
    assert (
        second[6] == system + "[ANSWER] 2</s>\n[INST] Three [/INST]\n[ANSWER] 3</s>\n"
    )
    assert (first[:5], second[:5]) == ((1, 0, 5, 0, False), (1, 5, 2, 2, True))
    assert [second[6][span["start"] : span["end"]] for span in second[7]] == ["3"]


@pytest.mark.parametrize("history_turns", [0, 3])
def test_window_invariants_hold_for_short_and_long_conversations(
    spark, vocabulary, any_limits, history_turns
):
    rng = random.Random(1)
    budget = WindowBudget(150, 60, history_turns, segment_turns=16)
    turns = [
        (
            conv_id,
            10 * n,
            rng.choice(["user", "assistant"] * 4 + ["system", "tool"]),
            text,
        )
        for conv_id, length in enumerate([1, 2, 15, 16, 17, 32, 33, 400, 401], start=1)
        for n in range(length)
        for text in [" ".join(make_random_words(rng.random(), rng.randrange(9)))]
    ]
    turns = [
        (c, n, "system" if c % 2 and not n else role, text)
        for c, n, role, text in turns
    ]
    windows_df = materialize(
        format_conversations(make_conversations_df(spark, turns), vocabulary, budget)
    )
    conversations = sort_turns(turns)
    covered = dict.fromkeys(range(1, 10), 0)
    for (
        conv_id,
        first_turn,
        n_turns,
        n_repeated,
        is_last,
        n_tokens,
        text,
        spans,
    ) in rows(windows_df):
        all_turns, parsed = conversations[conv_id], list(TEMPLATE.parse(text))
        system = all_turns[:1] if first_turn and all_turns[0][0] == "system" else []
        n_history = n_repeated - len(system)
        assert first_turn == covered[conv_id] and 0 <= n_history <= history_turns
        assert (
            parsed == system + all_turns[first_turn - n_history : first_turn + n_turns]
        )
        assert n_tokens == vocabulary.count(text) <= budget.tokens
        answers = [body for role, body in parsed[n_repeated:] if role == "assistant"]
        assert [text[span["start"] : span["end"]] for span in spans] == answers
        covered[conv_id] += n_turns
        assert is_last == (covered[conv_id] == len(all_turns))
    assert covered == {
        conv_id: len(all_turns) for conv_id, all_turns in conversations.items()
    }
    segment_starts_df = windows_df.where(
        "conv_id = 9 AND first_turn > 0 AND first_turn % 16 = 0"
    )
    assert (segment_starts_df.where("n_repeated > 1").count() > 15) == (
        history_turns > 0
    )
    for df in (windows_df, windows_df.repartition(3, "text")):
        assert [row[:5] for row in rows(digest_conversations(df))] == list(
            reference_digests(turns)
        )


@pytest.mark.parametrize("template", [TEMPLATE, CHATML_TEMPLATE])
def test_text_and_roles_cannot_inject_control_strings(spark, vocabulary, template):
    rng = random.Random(2)
    parts = [
        part for c in template.controls for part in (c, c[:2], c[2:], c[0])
    ] + list("\\\n é🙂")
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(600)]
    escaped_df = create_local_df(spark, zip(texts), "text string").select(
        template.escape(col("text"))
    )
    for text, (escaped,) in zip(texts, escaped_df.collect(), strict=True):
        assert unescape(escaped) == text and not any(
            c in escaped for c in template.controls
        )
    roles = [
        rng.choice(["system", "user", "assistant", text]) for text in reversed(texts)
    ]
    turns = [(1 + n // 7, n, *turn) for n, turn in enumerate(zip(roles, texts))]
    turns_df = make_conversations_df(spark, turns)
    windows_df = format_conversations(
        turns_df, vocabulary, WindowBudget(99, 50), template
    )
    actual = rows(digest_conversations(windows_df, template))
    assert [row[:5] for row in actual] == list(reference_digests(turns))


def test_edge_case_rows(spark, vocabulary):
    long_text = " ".join(make_random_words(3, 60_000))
    turns = [
        *[
            (1, 0, "user", None),
            (1, 1, "assistant", ""),
            (1, None, "assistant", "last"),
        ],
        *[(2, 0, "user", "b"), (2, 0, "user", "a"), (2, 1, "assistant", "x")] * 2,
        *[
            (3, 0, "system", "s"),
            (3, 1, "user", long_text),
            (3, 2, "assistant", long_text),
        ],
        (3, 3, None, "\0"),
        *[(4, 0, "system", long_text), (4, 1, "user", "q"), (4, 2, "assistant", "a")],
        *[
            (5, -(2**63), "system", "alone"),
            (None, 0, "user", "nobody's"),
            (6, None, None, None),
        ],
        *[(7, 0, "user", "z" * 400_000), (7, 1, "assistant", " " * 2_000_000)],
        *[(8, 0, "assistant", "again")] * 600,
    ]
    conflicting_cols = (
        "entry segment position count is_context first_turn n_turns body".split()
    )
    turns_df = make_conversations_df(spark, turns).withColumns(
        dict.fromkeys(conflicting_cols, lit("clash"))
    )
    windows_df = materialize(format_conversations(turns_df, vocabulary))
    assert [row[:5] for row in rows(digest_conversations(windows_df))] == list(
        reference_digests(turns)
    )
    oversized_df = windows_df.where("n_tokens > 2048").select(
        "conv_id", "first_turn", "n_repeated"
    )
    assert rows(oversized_df) == [(3, 0, 0), (3, 2, 1), (4, 0, 0), (7, 0, 0), (7, 1, 0)]


def test_empty_input(spark, vocabulary):
    windows_df = format_conversations(make_conversations_df(spark, []), vocabulary)
    assert windows_df.collect() == digest_conversations(windows_df).collect() == []


def test_sample_conversations_round_trip(spark, medium_tables):
    turns_df = plans.read(spark, medium_tables, "conversations")
    actual = rows(plans.formatting_report(turns_df.where("conv_id != 0")))
    assert [row[:5] for row in actual] == list(reference_digests(rows(turns_df)))
    assert max(row[6] for row in actual) > 1


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"]
)
def test_counts_tokens_for_each_vocabulary_format(file):
    vocabulary = Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], file))
    assert [vocabulary.count(text) for text in ("", "Hello world")] == [0, 2]
    assert vocabulary.count("<|endoftext|></s>") > 2


@pytest.mark.parametrize("reserved", ["#", "a\\b", "two words", "###", "T]x"])
def test_rejects_control_strings_that_cannot_be_escaped(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(reserved,))
