"""Text operators against brute-force versions and the tokenizer libraries.  All texts and personal data are made up."""

import collections
import functools
import hashlib
import math
import os
import random
import re
import time
import tracemalloc
import weakref
import zlib
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from ridelens.llm import backoff_model, language_id, packing, personal_data, piece_encoding, shingle_join, token_counts

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "  a  b ", "\n\n x\t\ty", "▁x ▁▁ y", "漢字 😀 é", "<s> <|endoftext|> it's", "x" * 3000, " " * 300 + "q",
       "the the  the", "the the  the", "aaaa " * 400]


def texts(seed, n, alphabet="ab \nthe  é漢1,.'\t"):
    chosen = random.Random(seed)
    return ODD + ["".join(chosen.choice(alphabet) for _ in range(chosen.randint(1, 60))) for _ in range(n)]


def table(spark, rows):
    """Documents with an extra column whose name clashes with the operators' own."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, length string")


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_pieces_match_the_library(spark):
    rows = texts(1, 400)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for row in piece_encoding.encode_and_decode(table(spark, rows), PIECES).collect():
        ids = library.encode(rows[row.doc_id] or "")
        assert (row.n_tokens, row.ids, row.decoded) == (len(ids), ",".join(map(str, ids)), library.decode(ids))


def test_token_counts_match_the_library(spark):
    rows = texts(2, 400)
    scores = token_counts.zipf_scores(PIECES)
    vocabulary = [("<unk>", 0.0), *[(f"<0x{b:02X}>", -50.0) for b in range(256)], *scores.items()]
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    for row in token_counts.count_tokens(table(spark, rows), PIECES).collect():
        parts = token_counts.marked_words(rows[row.doc_id] or "")
        assert row.n_tokens == sum(len(library.encode("▁" + word).ids) for word in parts)


def test_packing_keeps_every_token_once(spark):
    rows = texts(3, 300)
    library = Tokenizer.from_file(BYTES)
    packed = packing.pack_documents(table(spark, rows), BYTES, window=64, keep_ids=True).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for piece in packed:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
        assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, dtype="<u4").tobytes())
    for i, text in enumerate(rows):
        pieces = sorted(by_doc[i], key=lambda p: p.start)
        assert [x for p in pieces for x in p.ids] == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in pieces] == list(np.cumsum([0, *[p.length for p in pieces]])[:-1])
    for pieces in by_sequence.values():
        at = 0
        for piece in sorted(pieces, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 64
    assert len(by_sequence) * 64 <= 1.1 * sum(p.length for p in packed) + 64


def test_few_long_texts_fill_many_bins(spark):
    rows = ["word " * 100_000, "other " * 50_000]
    packed = packing.pack_documents(table(spark, rows), BYTES, window=16).select("sequence_id", "length").collect()
    assert len({piece.sequence_id >> 32 for piece in packed}) > 5
    assert len({piece.sequence_id for piece in packed}) * 16 <= 1.01 * sum(piece.length for piece in packed)


def test_the_whole_corpus_pipeline(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    known = corpus_pipeline.keep_known_languages(spark, table(spark, ["12 34", None]).withColumn("lang", F.lit("en")), data_dir)
    assert known.count() == 0
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    kept = {piece.doc_id for piece in pieces}
    assert kept <= docs.keys() and len(kept) > len(docs) / 2
    copies = collections.Counter(" ".join(words(docs[i].text)) for i in kept)
    assert max(copies.values()) == 1
    assert all(sum(p.length for p in of_doc) == of_doc[0].doc_tokens for of_doc in
               [[p for p in pieces if p.doc_id == i] for i in kept])


def test_packed_corpus_holds_the_tokens_of_the_redacted_texts(spark):
    rows = ["write to a@b.co " + "word " * 3000, "call +1 (499) 555-6503 now", "", "plain text"]
    docs = corpus_pipeline.redact(spark, table(spark, rows).withColumn("n_chars", F.length("text").cast("long")), "")
    redacted = {r.doc_id: r.text for r in docs.collect()}
    assert redacted[1] == "call [phone] now"
    sequences = collections.defaultdict(list)
    for piece in corpus_pipeline.pack(spark, docs, "").orderBy("sequence_id", "offset").collect():
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    joined = [i for _, ids in sorted(sequences.items()) for i in ids]
    library = Tokenizer.from_file(BYTES)
    wanted = [library.encode(text, add_special_tokens=False).ids + [1] for text in redacted.values()]
    assert all(len(ids) <= packing.WINDOW for ids in sequences.values())
    assert collections.Counter(joined) == collections.Counter(i for ids in wanted for i in ids)
    for ids in wanted:
        pieces = [ids[at:at + packing.WINDOW] for at in range(0, len(ids), packing.WINDOW)]
        assert all(any(s[at:at + len(p)] == p for s in sequences.values() for at in range(len(s))) for p in pieces)


def test_best_fit_takes_the_tightest_window():
    numbers, offsets = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert numbers.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


STRICT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def certain(kind, value):
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_matches_plain_patterns(spark):
    chosen = random.Random(4)
    parts = ["1", "55", "+1", "+", " ", "-", ".", "(", ")", "@", "a", "b.c", "é", "😀", "192.168.1.1",
             "4111 1111 1111 1111", "_x", "\n", "999.1.1.1", "a@b.co"]
    rows = [None, "", "a" * 5000, "12 " * 2000, "1." * 2000, "a@b" + ".c" * 1000]
    rows += ["".join(chosen.choice(parts) for _ in range(chosen.randint(1, 40))) for _ in range(600)]
    for row in personal_data.find_personal_data(table(spark, rows)).collect():
        spans = [(k, m.start(), m.end()) for k, p in STRICT.items() for m in re.finditer(p, rows[row.doc_id] or "")
                 if certain(k, m.group())]
        listed = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}
        assert row.n_email == sum(k == "email" for k, _, _ in spans)


def test_redaction_leaves_the_rest_of_the_text(spark):
    docs = spark.createDataFrame([(1, "é write a@b.co or +1 (499) 555-6503 now"), (2, "clean 12"), (3, None)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in personal_data.redact_personal_data(docs).collect()}
    assert got == {1: "é write [email] or [phone] now", 2: "clean 12", 3: None}


def test_redaction_keeps_columns_of_any_name(spark):
    docs = table(spark, ["write a@b.co"]).selectExpr("doc_id", "text", "1 as spans", "2 as certain", "3 as candidates", "4 as row",
                                                    "5 as `a.b`")
    got = personal_data.redact_personal_data(docs)
    assert got.columns == docs.columns
    assert tuple(got.first()) == (0, "write [email]", 1, 2, 3, 4, 5)


def test_texts_with_very_many_spans(spark):
    """One text with 20,000 made-up addresses of two kinds, and overlapping ones at its end."""
    parts = [(f"user{i}@mail{i % 7}.org", "email") if i % 2 else (f"10.0.{i % 250}.7", "ip") for i in range(20_000)]
    text = "é" + " ".join(value for value, _ in parts) + " +1.22.33.44555"
    began = time.monotonic()
    row = personal_data.redact_personal_data(table(spark, [text])).first()
    assert row.text.startswith("é" + " ".join(f"[{kind}]" for _, kind in parts) + " ")
    found = personal_data.find_personal_data(table(spark, [text])).first()
    assert found.n_email == 10_000 and found.n_ip >= 10_000
    assert time.monotonic() - began < 90


@pytest.mark.parametrize("n", [30, 400])
def test_variants_of_personal_data_are_redacted(spark, n):
    """Three in ten of each kind are written in a way that the strict patterns miss.  All values are made up."""
    chosen = random.Random(8)
    digits = lambda k: "".join(chosen.choice("123456789") for _ in range(k))
    rows, wanted = [], []
    for i in range(n):
        odd = i % 10 < 3
        card = next(c for c in iter(lambda: digits(16), None) if certain("card", c) != odd)
        phone = f"{'' if odd else '+'}1 ({digits(3)}) 555-{digits(4)}"
        email = f"ann{digits(2)} (at) example (dot) com" if odd else f"ann{digits(2)}@example.com"
        ip = ("[.]" if odd else ".").join(str(chosen.randint(1, 255)) for _ in range(4))
        other = chosen.choice(["2024-03-17", "17.03.2024", "10.0.19041.1", "12.345.678", f"a{digits(9)}f", "1990-2004", "3.14159265"])
        for kind, value in (("phone", phone), ("email", email), ("ip", ip), ("card", card)):
            rows.append(f"so {value} and, {other}, end")
            wanted.append(f"so [{kind}] and, {other}, end")
    got = {r.doc_id: r.text for r in personal_data.redact_personal_data(table(spark, rows)).collect()}
    assert [got[i] for i in range(len(rows))] == wanted


def test_languages_of_texts_left_out_of_training(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = language_id.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = language_id.label_languages(table(spark, [None, "", "12 34"]), None).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_forward_backward_matches_enumeration():
    chosen = np.random.default_rng(5)
    evidence, transitions = chosen.normal(size=(4, 2)), np.array([[0.8, 0.2], [0.3, 0.7]])
    weight = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        p = np.exp(sum(evidence[i, y] for i, y in enumerate(path))) * np.prod([transitions[a, b] for a, b in zip(path, path[1:])])
        for i, y in enumerate(path):
            weight[i, y] += p
    got = language_id.word_marginals(np.vstack([evidence, evidence[:1]]), np.array([4, 1]), transitions)
    assert np.allclose(got[:4], weight / weight.sum(axis=1, keepdims=True))


def test_gradient_of_the_chain_matches_differences():
    chosen = np.random.default_rng(6)
    evidence, potentials = chosen.normal(size=(7, 3)), chosen.normal(size=(3, 3))
    labels, sizes = chosen.integers(0, 3, 7), np.array([4, 1, 2])

    def likelihood(evidence, potentials):
        total, at = 0.0, 0
        for size in sizes:
            def log_weight(path):
                return (sum(evidence[at + i, y] for i, y in enumerate(path))
                        + sum(potentials[a, b] for a, b in zip(path, path[1:])))
            total += log_weight(labels[at:at + size])
            total -= np.log(sum(np.exp(log_weight(path)) for path in np.ndindex(*[3] * size)))
            at += size
        return total

    slopes = language_id.likelihood_gradient(evidence, labels, sizes, potentials)
    for values, slope, use in ((evidence, slopes[0], lambda v: likelihood(v, potentials)),
                               (potentials, slopes[1], lambda v: likelihood(evidence, v))):
        for place in np.ndindex(values.shape):
            step = np.zeros(values.shape)
            step[place] = 1e-5
            assert slope[place] == pytest.approx((use(values + step) - use(values - step)) / 2e-5, abs=1e-6)


def test_the_training_sample_does_not_depend_on_the_partitions(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sample = language_id.training_sample(docs, 20)
    assert sample and sample == language_id.training_sample(docs.repartition(7), 20)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_texts_match_all_pairs(spark, width, percent):
    chosen = random.Random(6)
    base = [[chosen.choice("abcdefghij") * chosen.randint(1, 3) for _ in range(chosen.randint(1, 120))] for _ in range(20)]
    rows = [None, "", " \n", "One two", "one TWO", "one"]
    for _ in range(250):
        text = list(chosen.choice(base))
        for _ in range(chosen.choice([0, 1, 1, 2, 5])):
            text[chosen.randrange(len(text))] = "edited"
        rows.append(" ".join(text))
    sets = []
    for row in rows:
        w = words(row)
        sets.append({tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = shingle_join.group_similar_texts(table(spark, rows), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_texts_that_share_many_columns_are_paired_about_once(spark):
    chosen = random.Random(4)
    texts = {node: set(chosen.sample(range(200), 120)) for node in range(30)} | {30: {5}, 31: {5, 900}, 32: {900}}
    columns = spark.createDataFrame([(gram, node, node) for node, grams in texts.items() for gram in grams],
                                    "gram long, node long, component long")
    left = (shingle_join._with_earlier_columns(columns).withColumn("size", F.lit(100))
            .withColumn("parity", F.array_repeat(F.lit(0), shingle_join.PARITY_BITS // 64)))
    pairs = [(r.a, r.b) for r in shingle_join._column_pairs(left, 80).collect()]
    wanted = {(a, b) for a in texts for b in texts if a < b and texts[a] & texts[b]}
    assert set(pairs) == wanted
    assert len(pairs) < 2 * len(wanted)


def test_near_copies_without_an_id_are_compared(spark):
    base = [f"w{i}" for i in range(100)]
    # The middle text is similar to both others, which are too different from each other.
    first, middle, last = base, ["x"] * 6 + base[6:], ["x"] * 6 + base[6:94] + ["y"] * 6
    alone = [f"v{i}" for i in range(100)]
    rows = [(1, first), (None, middle), (3, last), (None, alone), (None, alone), (None, alone[:-3]), (None, []), (8, ["other"])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in shingle_join.group_similar_texts(docs, 3, 88).where("doc_id is not null").collect()}
    assert got == {1: 1, 3: 1, 8: 8}
    kept = [(r.doc_id, r.text[:2]) for r in shingle_join.keep_one_of_each_group(docs, 3, 88).collect()]
    assert sorted(kept, key=str) == [(1, "w0"), (8, "ot"), (None, ""), (None, "v0")]


def test_parity_maps_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for size in (1, 40, 900, 20_000):
        grams = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        other = np.concatenate([grams[size // 10:], rng.integers(0, 1 << 63, size // 7, dtype=np.uint64)])
        differing = sum(int(x).bit_count() for x in (shingle_join._parity(grams) ^ shingle_join._parity(other)).view(np.uint64))
        assert differing <= len(np.setxor1d(grams, other))


def test_fine_parity_maps_fold_to_the_shorter_length(spark):
    rng = np.random.default_rng(8)
    rows, differing = [], []
    for a_size, b_size in ((600, 700), (1000, 1040), (1040, 1000), (5000, 5000), (100, 600)):
        a = rng.integers(0, 1 << 63, a_size, dtype=np.uint64)
        b = np.concatenate([a[:b_size - 9], rng.integers(0, 1 << 63, max(b_size - min(a_size, b_size - 9), 0), dtype=np.uint64)])
        maps = [None if m is None else m.tolist() for m in map(shingle_join._fine_parity, (a, b))]
        rows.append(maps)
        differing.append(len(np.setxor1d(a, b)))
    got = [r[0] for r in spark.createDataFrame(rows, "a array<long>, b array<long>").coalesce(1).select(
        shingle_join._fine_difference(F.col("a"), F.col("b"))).collect()]
    assert got[-1] == 0 and all(0 < found <= most for found, most in zip(got[:-1], differing))


@pytest.mark.parametrize("chunk_bytes,history_share,order", [(3000, 1 << 22, 3), (3000, 200, 2), (200, 20, 2), (200, 20, 4)])
def test_backoff_scores_match_plain_counting(spark, chunk_bytes, history_share, order):
    chosen = random.Random(7)
    rows = [None, ""] + [" ".join(chosen.choice(["a", "B", "b", "the", f"x{chosen.randint(0, 99)}"])
                                  for _ in range(chosen.randint(0, 50))) for _ in range(200)]
    token_rows = [words(r) + ["</s>"] for r in rows]
    learned = [i % 5 != 0 for i in range(len(rows))]
    grams = collections.Counter()
    for t in [["<s>"] + t for t, on in zip(token_rows, learned) if on]:
        grams.update((tuple(t[i - m:i]), t[i]) for i in range(1, len(t)) for m in range(1, min(i, order - 1) + 1))
    count, history, after = collections.Counter(), collections.Counter(), collections.defaultdict(list)
    for (h, w), c in grams.items():
        count[w] += c * (len(h) == 1)
        history[h] += c
        after[h].append((w, c))
    n = sum(count.values())
    unseen = max(sum(c == 1 for c in count.values()), 1) / (n + 1)
    discounts = {m: backoff_model.good_turing_discounts([sum(c == r and len(h) == m for (h, _), c in grams.items())
                                                         for r in range(1, 7)]) for m in range(1, order)}

    @functools.cache
    def facts(h):
        taken = sum(c * (1 - discounts[len(h)][c - 1]) for _, c in after[h] if c <= 5)
        kept, left = (1, taken / history[h]) if taken else (history[h] / (history[h] + 1), 1 / (history[h] + 1))
        return kept, left / (1 - sum(probability(h[1:], x) for x, _ in after[h]))

    def probability(h, w):
        if not h:
            return count[w] / n * (1 - unseen) if count[w] else unseen
        if not history[h]:
            return probability(h[1:], w)
        kept, weight = facts(h)
        c = grams[h, w]
        return (discounts[len(h)][c - 1] if c <= 5 else 1) * c * kept / history[h] if c else weight * probability(h[1:], w)

    for h in list(history)[:9]:
        assert sum(probability(h, w) for w in [*count, "never seen"]) == pytest.approx(1)
    docs = table(spark, rows)
    got = backoff_model.score_texts(docs, F.col("doc_id") % 5 != 0, chunk_bytes, history_share, order).collect()
    assert len(got) == len(rows)
    for row in got:
        t = token_rows[row.doc_id]
        marked = ["<s>"] + t
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(t), sum(count[w] > 0 for w in t), n)
        assert row.score == pytest.approx(sum(math.log10(probability(tuple(marked[max(0, i - order + 1):i]), marked[i]))
                                              for i in range(1, len(marked))))


def test_backoff_scoring_shuffles_texts_and_answers_only_once(spark):
    texts = [(i, None if i == 7 else f"made up words number {i % 9} and {i}") for i in range(60)]
    docs = spark.createDataFrame([*texts, *texts[:5], (None, "")], "doc_id long, text string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    scored = backoff_model.score_texts(docs, F.col("doc_id") % 5 != 0, chunk_bytes=200)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive
    # Repeated rows, null texts and null ids are all scored.
    assert sorted(str(r.doc_id) for r in scored.collect()) == sorted(str(r.doc_id) for r in docs.collect())


def test_backoff_counting_holds_few_copies_of_its_tokens():
    words_drawn = np.random.default_rng(2).zipf(1.3, 300_000) % 50_000
    texts = [" ".join(map(str, part)) for part in np.split(words_drawn, 300)]
    rows = pa.table({"text": texts, "learns": [True] * 300})
    chunk = backoff_model._Chunk(rows)
    tracemalloc.start()
    for _ in range(2):
        chunk.lengthen(np.ones(len(chunk.keys), dtype=np.int64), 50, 1 << 22)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 75 * len(chunk.word)


def test_backoff_counting_of_a_full_chunk_takes_turns_and_little_memory():
    # Made-up words, as many as one chunk may hold.
    drawn = np.random.default_rng(3).zipf(1.3, backoff_model.CHUNK_BYTES // 4) % 200_000
    text = " ".join(map(str, drawn.tolist()))[:backoff_model.CHUNK_BYTES]
    texts = [text[at:at + 4000] for at in range(0, len(text), 4000)]
    rows = pa.record_batch({"text": texts, "learns": [True] * len(texts)})
    packed = pa.table({"chunk": [0], "rows": [backoff_model._pack([rows])]})
    found, facts, parts = None, [], 8

    def answered(asked, answer, length):
        answers = pa.concat_tables([answer(asked.slice(i, 1)) for i in range(len(asked))])
        for column in {"rare", "followers", "classes"} - set(answers.column_names):
            answers = answers.append_column(column, pa.nulls(len(answers), pa.binary()))
        answers = answers.append_column("length", pa.array([length] * len(answers)))
        facts.append({n: sum(answers[n].to_pylist()) for n in answers.column_names if pa.types.is_integer(answers[n].type)}
                     | {"spread": backoff_model._spread_histories([])})
        return answers.select(["length", "asker", "part", "totals", "rare", "followers", "classes"])

    found = answered(backoff_model._ask_words(0, backoff_model._Chunk(pa.Table.from_batches([rows])), parts),
                     backoff_model._answer_words, 1)
    pairs = backoff_model._ask_longer(packed, found, facts, parts, 1 << 22)
    found = pa.concat_tables([found, answered(pairs, backoff_model._answer_longer, 2)])
    whole = backoff_model._ask_longer(packed, found, facts, parts, 1 << 22)
    tracemalloc.start()
    turns = [backoff_model._ask_longer(packed, found, facts, parts, 1 << 22, turn, 2) for turn in range(2)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [t["part"].to_pylist() for t in turns] == [[0, 2, 4, 6], [1, 3, 5, 7]]
    assert pa.concat_tables(turns).sort_by("part").equals(whole)
    assert peak < 200e6, peak


def test_backoff_counting_asks_for_each_pair_in_few_bytes():
    # Made-up words, some of them frequent.
    drawn = [str(n) for n in np.random.default_rng(4).zipf(1.3, 200_000) % 50_000]
    rows = pa.record_batch({"text": [" ".join(drawn)], "learns": [True]})
    asked = backoff_model._ask_words(0, backoff_model._Chunk(pa.Table.from_batches([rows])), 4)
    words = pa.concat_tables([backoff_model._answer_words(asked.slice(i, 1)) for i in range(4)])
    facts = [{n: sum(words[n].to_pylist()) for n in ("tokens", "types", "singles")}]
    found = words.select(["asker", "part", "totals"]).append_column("length", pa.array([1] * 4))
    packed = pa.table({"chunk": [0], "rows": [backoff_model._pack([rows])]})
    pairs = backoff_model._ask_longer(packed, found, facts, 4, 1 << 22)
    sent = sum(len(value) for row in pairs.to_pylist() for value in row.values() if isinstance(value, bytes))
    assert sent < 9 * len(set(zip(drawn, drawn[1:])))


def test_workers_free_vocabularies_before_other_work():
    vocabulary = weakref.ref(packing.byte_vocabulary(BYTES))
    assert vocabulary()
    docs = MagicMock()
    shingle_join.rarity_sketch(docs, 3)
    tally = docs.select().mapInArrow.call_args.args[0]
    list(tally(iter([])))
    assert not vocabulary()


def test_rows_sent_to_workers_at_a_time_are_only_lowered(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        for given, expected in (("10000", "1000"), ("0", "1000"), ("50", "50")):
            spark.conf.set(name, given)
            shingle_join.group_similar_texts(table(spark, []))
            assert spark.conf.get(name) == expected
    finally:
        spark.conf.set(name, before)


def test_backoff_scores_of_texts_without_words(spark):
    got = backoff_model.score_texts(table(spark, ["", None]), F.lit(True)).collect()
    assert [(r.n_tokens, r.n_known) for r in got] == [(1, 1)] * 2


def test_empty_tables_give_no_rows(spark):
    none = table(spark, []).withColumn("lang", F.lit("en"))
    assert piece_encoding.encode_and_decode(none, PIECES).count() == 0
    assert packing.pack_documents(none, BYTES).count() == 0
    assert token_counts.count_tokens(none, PIECES).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert language_id.label_languages(none, language_id.fit_on(none)).count() == 0
    assert shingle_join.group_similar_texts(none).count() == 0
    assert backoff_model.score_texts(none, F.lit(True)).count() == 0
