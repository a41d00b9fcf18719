"""Byte-level coding, dataset manifests and dialogue repair.  All texts and turns are made up for the tests."""

import base64
import hashlib
import heapq
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from ridelens.llm import byte_encoding, dialogue_repair, merkle_manifest

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("whole", pat_str=byte_encoding.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_ids_match_the_library_on_whole_texts(spark, library):
    chosen = random.Random(5)
    alphabet = ["a", "B", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "1", ".", "'s", "'", "漢", "é", "😀", "é"]
    rows = [None, "", " ", "\n\n", "<|endoftext|>", "x" * 3000, "a" + " " * 5000, " " * 5000 + "b", "a" + "\n" * 4096 + "\tb ",
            "漢字" * 40_000]
    rows += ["".join(chosen.choices(alphabet, k=chosen.randint(1, 60))) for _ in range(300)]
    rows += ["".join(chosen.choices(alphabet, k=150_000)), "word " * 60_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, ids string")
    got = byte_encoding.encode_and_decode(docs, RANKS).collect()
    assert len(got) == len(rows)
    digests = {r.doc_id: r for r in byte_encoding.encoding_digests(docs, RANKS).collect()}
    for row in got:
        text = rows[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.ids == ids and bytes(row.decoded) == text.encode()
        digest = digests[row.doc_id]
        assert digest.n_tokens == len(ids)
        assert digest.ids_sha256 == sha(",".join(map(str, ids))) and digest.decoded_sha256 == sha(text)


def test_a_million_spaces_are_one_match(library):
    encoder = byte_encoding.byte_encoder(RANKS)
    run = " " * 1_000_000
    assert encoder.encode(f"a{run}b") == library.encode_ordinary("a") + encoder.one_match.encode_ordinary(run[1:]) + library.encode_ordinary(" b")
    assert encoder.decode(encoder.encode(run)) == run.encode()


def plain_manifest(rows, changed):
    """Leaf, subroot, root, proof and folded root per id, hashing every tree anew."""
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    def leaf(row):
        return sha("".join(map(field, row)))

    def tree(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
        return levels

    def siblings(levels, at):
        out = []
        for level in levels[:-1]:
            start = at // 8 * 8
            out += [d for i, d in enumerate(level[start:start + 8], start) if i != at]
            at //= 8
        return out

    parts = {}
    for row in rows:
        parts.setdefault(row[2], []).append(row)
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        parts[lang].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
    trees = [tree([leaf(row) for row in parts[lang]]) for lang in order]
    top = tree([levels[-1][0] for levels in trees])
    out = []
    for part, (lang, levels) in enumerate(zip(order, trees)):
        for at, row in enumerate(parts[lang]):
            proof = siblings(levels, at) + siblings(top, part)
            other = list(levels[0])
            other[at] = leaf(changed(row))
            subroots = [t[-1][0] for t in trees]
            subroots[part] = tree(other)[-1][0]
            folded = tree(subroots)[-1][0]
            out.append((row[0], levels[0][at], levels[-1][0], top[-1][0], sha("".join(proof)), folded,
                        folded == top[-1][0]))
    return out


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_manifest_matches_hashing_every_tree_anew(spark, levels):
    chosen = random.Random(3)
    langs = ["en"] * 9 + ["de", "DE", "é", "漢", "", None] + [f"x{i}" for i in range(10)]
    rows = [(i, chosen.choice(["web", "", None]), chosen.choice(langs), chosen.choice([0, -5, None]),
             chosen.choice(["", None, "Ab é", "ab", "Ünicode 😀" * 30])) for i in range(300)]
    rows += [(None, "web", "en", 1, "A"), (None, "web", "en", 1, "B"), (7, "web", "en", 1, "C")]
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], "doc_id long, source string, lang string, n_chars long, "
                                                                     "text string, leaf string, tree string")
    leaf = merkle_manifest.leaf_hash([F.col(c) for c in merkle_manifest.DOCUMENT_COLUMNS])
    found = merkle_manifest.leaf_hash([F.lower(c) if c == "text" else F.col(c) for c in merkle_manifest.DOCUMENT_COLUMNS])
    got = [tuple(r) for r in merkle_manifest.build_manifest(docs, leaf, found, block_levels=levels).collect()]
    want = plain_manifest(rows, lambda row: (*row[:4], row[4] and row[4].lower()))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_manifests_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "en")], "doc_id long, lang string")
    leaf = merkle_manifest.leaf_hash([F.col("doc_id")])
    assert tuple(merkle_manifest.build_manifest(docs, leaf).first()) == (1, *[sha("1:1")] * 3, sha(""), sha("1:1"), True)
    assert merkle_manifest.build_manifest(docs.limit(0), leaf).count() == 0


def plain_repair(turns):
    """Cheapest cost and first letters by working through every cost in turn."""
    legal = re.compile("(s?(ua)+)?")
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(turns) and legal.fullmatch(roles):
            return cost, edits
        if (at, roles) in done:
            continue
        done.add((at, roles))
        for role in "ua":
            heapq.heappush(waiting, (cost + 5, edits + "I", at, roles + role))
        if at < len(turns):
            heapq.heappush(waiting, (cost + 2, edits + "D", at + 1, roles))
            if turns[at] != "x":
                extra = 5 if turns[at].isupper() else 0
                heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, roles + turns[at].lower()))
                for role in "ua":
                    heapq.heappush(waiting, (cost + 1 + extra, edits + "R", at + 1, roles + role))


def test_cheapest_edits_match_plain_search():
    chosen = random.Random(9)
    for turns in ["", "s", "x", "U", "ua", "sua", "sS"] + ["".join(chosen.choices("suaoSUAOxuaua", k=chosen.randint(1, 5)))
                                                           for _ in range(400)]:
        assert dialogue_repair.cheapest_edits(turns) == plain_repair(turns), turns


def test_long_dialogues_are_searched_in_proportion():
    chosen = random.Random(4)
    turns = "".join(chosen.choices("suaoSUAOxuauauaua", k=20_000))
    cost, edits = dialogue_repair.cheapest_edits(turns)
    bound = dialogue_repair.suffix_bounds(turns)[0][0]
    assert bound <= cost <= bound + 10 and len(edits) - edits.count("I") == len(turns)


def test_dialogues_are_repaired_and_reported(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Yes!\n"),
            (2, 0, "user", "Same."), (2, 1, "user", "Same."), (2, 2, "assistant", "cut off"), (2, 2, "assistant", "Whole."),
            (3, None, None, None), (4, 5, "assistant", "Alone."), (None, 0, "user", "Hm?"), (None, 1, "tool", "42.")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], "conv_id long, turn long, role string, text string, "
                                                                  "place string, fault string")
    repaired = dialogue_repair.repair_dialogues(turns)
    got = {r.conv_id: tuple(r)[1:] for r in dialogue_repair.repair_report(repaired).collect()}
    assert got == {
        1: (2, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi.\nassistant:Yes!\n")),
        2: (0, 0, 1, 1, 2, 4, "KDKD" if "Whole." < "cut off" else "KDDK", sha("user:Same.\nassistant:Whole.")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")),
        4: (0, 0, 0, 0, 0, 2, "D", sha("")),
        None: (0, 0, 0, 0, 1, 1, "KR", sha("user:Hm?\nassistant:42.")),
    }
    assert dialogue_repair.repair_report(dialogue_repair.repair_dialogues(turns.limit(0))).count() == 0
