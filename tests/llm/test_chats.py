import hashlib

from costflow.llm import chats
from costflow.llm.tokens import encoder, tokenizer_file

#: Made-up conversations; some begin alike, some quote the template's marks.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello"), (1, 2, "assistant", "Hi </s> there"), (1, 3, "user", "Bye"),
    (2, 0, "system", "Be brief."), (2, 1, "user", "Hello"), (2, 2, "assistant", "Good day"),
    (3, 0, "system", "Be brief."), (3, 1, "user", r"<\s> [\\INST] [/INST] <"), (3, 2, "assistant", r"[ROLE] x [/ROLE] \<<SYS>>"),
    (4, 0, "user", "Hello"), (4, 1, "assistant", None), (4, 1, "assistant", None), (5, 0, None, None), (6, 0, "tool [/ROLE] ", " \n "),
    (7, 2, "assistant", "last"), (7, None, "user", "first"), (None, 0, "user", "nobody"),
]
SCHEMA = "conv_id long, turn int, role string, text string"


def test_tree_and_what_is_read_back(spark):
    nodes, members = chats.prefix_tree(spark.createDataFrame(TURNS, SCHEMA).repartition(3), tokenizer_file("byte_bpe_50k.json"))
    rows = {r.conv_id: r for r in chats.read_back(nodes, members).collect()}
    talks = {}
    for c, turn, role, text in sorted((t for t in TURNS if t[0]), key=lambda t: (t[0], -1 if t[1] is None else t[1])):
        talks.setdefault(c, []).append((role or "", text or ""))
    assert set(rows) == set(talks)
    for c, talk in talks.items():
        loss = "".join(t for r, t in talk if r == "assistant")
        assert rows[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in talk).encode()).hexdigest()
        assert (rows[c].n_turns, rows[c].loss_chars, rows[c].loss_sha256) == (len(talk), len(loss), hashlib.sha256(loss.encode()).hexdigest())

    found, paths = {r.node: r for r in nodes.collect()}, {}
    for m in sorted(members.collect(), key=lambda m: (m.conv_id, m.depth)):
        paths.setdefault(m.conv_id, []).append(found[m.node])
    distinct = {tuple(talk[: k + 1]) for talk in talks.values() for k in range(len(talk))}
    assert len(found) == len(distinct)
    enc, at = encoder(tokenizer_file("byte_bpe_50k.json")), 0
    for r in sorted(found.values(), key=lambda r: (r.start, r.length)):
        assert r.start == at and r.ids == enc.whole(r.text)
        at += r.length
    for path in paths.values():
        for k, r in enumerate(path):
            assert [tuple(a) for a in r.ancestors] == [(p.start, p.length) for p in path[:k]]
            assert r.position == sum(p.length for p in path[:k])


def test_no_conversations(spark):
    nodes, members = chats.prefix_tree(spark.createDataFrame([], SCHEMA), tokenizer_file("byte_bpe_50k.json"))
    assert nodes.count() == 0 and chats.read_back(nodes, members).count() == 0
