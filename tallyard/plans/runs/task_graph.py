"""Traversals of a single workflow's task dependency graph.

A workflow definition is a single row, so its graph is bounded by the row size. Traversing it in memory takes
one pass, whereas joins would require a shuffle per step and materialize the transitive closure.
"""

from collections.abc import Iterable, Iterator

from tallyard.operators.rows import Record

Edges = dict[str, set[str]]


def build_upstream_edges(tasks: Iterable[Record | None] | None) -> Edges:
    """Map each task to its upstream tasks, merging duplicates and dropping unnamed tasks and unknown dependencies."""
    upstream: Edges = {}
    for task in tasks or ():
        if task and task["task_name"] is not None:
            upstream.setdefault(task["task_name"], set()).update(task["upstream"] or ())
    return {
        name: {parent for parent in parents if parent in upstream}
        for name, parents in upstream.items()
    }


def _reverse_edges(edges: Edges) -> Edges:
    reversed_edges: Edges = {name: set() for name in edges}
    for name, neighbors in edges.items():
        for neighbor in neighbors:
            reversed_edges[neighbor].add(name)
    return reversed_edges


def stages(upstream: Edges) -> dict[str, int]:
    """Return the longest path length to each task, in topological order.

    Tasks on or downstream of a cycle are omitted.
    """
    downstream = _reverse_edges(upstream)
    in_degree = {name: len(parents) for name, parents in upstream.items()}
    queue = [name for name, degree in in_degree.items() if not degree]
    stage_by_task: dict[str, int] = {}
    for name in queue:
        stage_by_task[name] = max(
            (stage_by_task[parent] + 1 for parent in upstream[name]), default=0
        )
        for child in downstream[name]:
            in_degree[child] -= 1
            if not in_degree[child]:
                queue.append(child)
    return stage_by_task


def _compute_reachability(edges: Edges, task_bits: dict[str, int]) -> dict[str, int]:
    """Map each task to the bitwise OR of `task_bits` for all tasks reachable through one or more edges."""
    reachability: dict[str, int] = {}
    for start in {**stages(edges), **edges}:
        mask = 0
        visited = set(edges[start])
        queue = list(edges[start])
        for name in queue:
            mask |= task_bits.get(name, 0) | reachability.get(name, 0)
            if name not in reachability:
                queue.extend(edges[name] - visited)
                visited |= edges[name]
        reachability[start] = mask
    return reachability


def check_definition(workflow: Record) -> Iterator[Record]:
    """Yield one record per workflow task with `on_cycle`, `stage` and `n_downstream`."""
    upstream = build_upstream_edges(workflow["tasks"])
    task_bits = {name: 1 << index for index, name in enumerate(upstream)}
    stage_by_task = stages(upstream)
    for name, downstream_mask in _compute_reachability(
        _reverse_edges(upstream), task_bits
    ).items():
        yield workflow | {
            "task_name": name,
            "on_cycle": bool(downstream_mask & task_bits[name]),
            "stage": stage_by_task.get(name),
            "n_downstream": (downstream_mask & ~task_bits[name]).bit_count(),
        }


def in_running_order(workflow: Record) -> Iterator[Record]:
    """Yield the workflow's topologically sorted task `names` and their `upstream` indices.

    Yields nothing if the graph is empty or contains a cycle.
    """
    upstream = build_upstream_edges(workflow["tasks"])
    index_by_task = {name: index for index, name in enumerate(stages(upstream))}
    if upstream and len(index_by_task) == len(upstream):
        yield {
            "workflow_id": workflow["workflow_id"],
            "names": list(index_by_task),
            "upstream": [
                [index_by_task[parent] for parent in upstream[name]]
                for name in index_by_task
            ],
        }


def trace_blocked(run: Record) -> Iterator[Record]:
    """Yield each blocked task with its number of root causes, the nearest cause and its distance.

    The run's `tasks` must contain only its failed and blocked tasks.
    """
    failed = sorted(task["task_name"] for task in run["tasks"] if task["is_failed"])
    upstream = build_upstream_edges(run["tasks"]) | {name: set() for name in failed}
    cause_masks = _compute_reachability(
        upstream, {name: 1 << index for index, name in enumerate(failed)}
    )
    # Breadth-first search from the sorted failures finds each task's nearest cause, breaking ties by name.
    downstream = _reverse_edges(upstream)
    nearest_causes = {name: (name, 0) for name in failed}
    queue = list(failed)
    for name in queue:
        cause, distance = nearest_causes[name]
        for child in downstream[name]:
            if child not in nearest_causes:
                nearest_causes[child] = (cause, distance + 1)
                queue.append(child)
    for name in upstream.keys() - failed:
        cause, distance = nearest_causes.get(name, (None, None))
        n_causes = cause_masks[name].bit_count()
        yield run | {
            "task_name": name,
            "n_causes": n_causes,
            "nearest_cause": cause,
            "distance": distance,
        }
