"""The trie of conversations against one that is built turn by turn."""

import hashlib
import random

from txnguard.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a long"


def expected(rows, others=()):
    turns = {conv: [] for conv in others}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(turn[2:] for turn in sorted(own)) for conv, own in turns.items()}
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = lambda of: [other for other in members if len(other) == len(of) + 1 and other[:len(of)] == of]
        ends = ",".join(str(conv) for conv in sorted(convs) if paths[conv] == node)
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children(node)),
                 sum(not children(other) for other in below),
                 sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_one_built_turn_by_turn(spark):
    # Made-up turns of few kinds, so that many conversations begin alike; some are long, and many are copies.
    rng = random.Random(4)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice((1, 2, 3, 5, 8, 21)) if conv < 50 else 4):
            text = rng.choice(("", "yes", "né", None)) if conv < 50 else "copy"
            rows.append((conv * 999 - 5000, turn, rng.choice(("user", None)) if turn < 2 and conv < 50 else "user", text, "clash", 1))
    rows += [(7, None, "user", "first", None, None), (7, 3, "user", "last", None, None), (None, 1, "user", "lost", None, None)]
    rows += rows[:3] * 2
    rng.shuffle(rows)
    found = prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(7,), (-9,), (12,)], "conv_id long"))
    found = found.collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected(rows, (7, -9, 12))


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], SCHEMA)).count() == 0
