"""A plain conversation trie in one dictionary, to compare with."""

from __future__ import annotations

import hashlib
from collections import defaultdict


def plain_nodes(conversations: list[tuple[int, list[tuple[str, str]]]]) -> dict[tuple[int, int], tuple]:
    """(conv_id, depth): the other values of every node. Turns are pairs of role and text."""
    members = defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    whole = defaultdict(list)
    for conv_id, turns in conversations:
        whole[tuple(turns)].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {
        (min(own), len(path)): (min(members[path[:-1]]) if path else None, len(own), children[path], leaves[path], saved[path], digest(whole.get(path, [])))
        for path, own in members.items()
    }
