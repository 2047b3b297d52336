"""In-memory reference implementations for validating the distributed algorithms."""

from collections import defaultdict


def find_components(nodes, edges):
    """Return the set of connected components, each a frozenset of nodes."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components, unvisited = set(), set(nodes)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        components.add(frozenset(component))
    return components


def group_by_label(pairs):
    """Group ``(member, label)`` pairs by label and return the set of member groups."""
    members = defaultdict(set)
    for member, label in pairs:
        members[label].add(member)
    return set(map(frozenset, members.values()))


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        previous, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous[column + 1] + 1,
                    previous[column] + (source_char != target_char),
                )
            )
    return costs[-1]
