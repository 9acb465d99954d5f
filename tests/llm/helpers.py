"""Plain versions that several tests compare with."""


def closure(ids, links):
    """The smallest id reachable from each id."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= (low[a], low[b]) != (m, m)
            low[a] = low[b] = m
    return low
