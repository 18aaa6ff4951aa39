"""In-memory graph algorithms that process the remaining small components within a task.

Distributed passes resolve most of a web graph quickly, but need one pass per edge to traverse its
chains. These helpers are used only for components whose edge count has been checked against
``ROWS_PER_TASK``.
"""

from collections import defaultdict

import pyarrow as pa

from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

COMPONENTS_SCHEMA = "id bigint, component bigint"
REACHED_SCHEMA = "id bigint, hops int"


def _build_adjacency_lists(
    edges: pa.Table, from_col: str, to_col: str
) -> dict[int, list[int]]:
    adjacency = defaultdict(list)
    for page, neighbour in zip(
        edges[from_col].to_numpy().tolist(), edges[to_col].to_numpy().tolist()
    ):
        adjacency[page].append(neighbour)
    return adjacency


def label_cycles(edges: pa.Table) -> pa.Table:
    """Label each page with the smallest ID in its strongly connected component (Kosaraju)."""
    successors = _build_adjacency_lists(edges, "src", "dst")
    predecessors = _build_adjacency_lists(edges, "dst", "src")
    postorder, visited = [], set()
    stack = [(page, False) for page in successors]
    while stack:
        page, explored = stack.pop()
        if explored:
            postorder.append(page)
        elif page not in visited:
            visited.add(page)
            stack.append((page, True))
            stack.extend(
                (successor, False)
                for successor in successors[page]
                if successor not in visited
            )
    ids, labels = [], []
    for root in reversed(postorder):
        if root in visited:
            visited.remove(root)
            members = [root]
            for page in members:
                new_members = visited.intersection(predecessors[page])
                visited -= new_members
                members.extend(new_members)
            ids += members
            labels += [min(members)] * len(members)
    return pa.table(
        {"id": pa.array(ids, pa.int64()), "component": pa.array(labels, pa.int64())}
    )


def finish_search(edges: pa.Table) -> pa.Table:
    """Complete a breadth-first search whose current frontier is encoded as self-loops."""
    successors = _build_adjacency_lists(edges, "src", "dst")
    frontier = {page for page, neighbours in successors.items() if page in neighbours}
    visited = set(frontier)
    ids = []
    distances = []
    hops = 0
    while frontier:
        hops += 1
        frontier = {
            successor for page in frontier for successor in successors[page]
        } - visited
        visited |= frontier
        ids += frontier
        distances += [hops] * len(frontier)
    return pa.table(
        {"id": pa.array(ids, pa.int64()), "hops": pa.array(distances, pa.int32())}
    )
