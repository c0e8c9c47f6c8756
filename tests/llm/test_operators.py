"""Operators for training data against brute-force versions on small, odd tables."""

from __future__ import annotations

import hashlib
import os
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from corpusmill.llm import encoding
from corpusmill.llm import exact_dedup as ed
from corpusmill.llm import graph, jobs
from corpusmill.llm import line_dedup as ld
from corpusmill.llm import near_duplicates as nd
from corpusmill.llm import packing as pk
from corpusmill.llm import quality_model as qm
from corpusmill.llm import quality_rules as qr
from corpusmill.llm import sanitize as sa
from corpusmill.llm import sentencepiece_codec as sc
from corpusmill.llm import suffix_dedup as sd
from corpusmill.llm import token_files as tf
from corpusmill.llm.encoding import piece_encoder
from tests.conftest import data_set

SCHEMA = "doc_id long, text string, lang string, keep string, version string, digest string"
NOTICE = "This line stands in a great many of the documents here."
PROSE = " ".join(f"word{k % 37}x{k % 11}" for k in range(300))
# Invented texts; the addresses and numbers belong to nobody.
TEXTS = [
    None, "", "", " ", "a", "a  b\n\n\tc", PROSE, PROSE, PROSE + " end", PROSE[:1500], "é ñ 漢字 😀 " * 30,
    *[f"{NOTICE}\nUnique line number {k} of this made up text\n  {NOTICE.upper()}" for k in range(7)],
    "write to jo.e@mail.example.com_or x@y.z.w now", "1.2.3.4.5 and 256.1.1.1 and 01.2.3.4",
    "4111 1111 1111 1111, 4111-1111-1111-1112, +1 (844) 555-2728, +12 3", "a" * 3000 + "@b." + "c." * 2000 + "d",
    "#$% | " * 40, "<|endoftext|> inside a text <s>",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if k % 2 else None, "k", "v", "d") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_rows(spark, docs):
    """The same with a repeated row, a repeated id with another text, and rows without an id."""
    more = [(6, PROSE, None, None, None, None), (7, "other text", None, None, None, None), (None, PROSE, None, None, None, None)]
    return docs.union(spark.createDataFrame(more, SCHEMA))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts() -> dict[int, str]:
    return {k: t or "" for k, t in enumerate(TEXTS)}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.mark.parametrize("digest", [ed.sha256_text, lambda t: F.char_length(t).cast("string")])
def test_copies_are_found_even_if_digests_clash(docs, digest):
    groups = defaultdict(list)
    for k, t in texts().items():
        groups[t].append(k)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in ed.find_exact_copies(docs, digest=digest).collect()}
    assert got == {k: (max(groups[t]), len(groups[t]), k == max(groups[t])) for k, t in texts().items()}


def test_shared_lines_go_except_from_the_last_document(docs):
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for k, t in texts().items():
        for line in t.split("\n"):
            holders[key(line)].add(k)
    result = ld.drop_shared_lines(docs)
    assert result.columns == [*docs.columns, "n_dropped"]
    for row in result.collect():
        lines = texts()[row["doc_id"]].split("\n")
        stay = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or row["doc_id"] == max(holders[key(x)])]
        assert ((row["text"] or ""), row["n_dropped"]) == ("\n".join(stay), len(lines) - len(stay))
    assert result.agg(F.sum("n_dropped")).first()[0] == 12


def test_statistics_of_text(docs):
    for row in docs.select("doc_id", qr.text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*").collect():
        text = texts()[row["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(row)[1:6] == expected


def test_binomial_tail_is_exact(spark):
    from math import comb

    rows = [(k, n) for n in (1, 7, 60, 900) for k in range(0, max(1, n // 25))]
    for r in spark.createDataFrame(rows, "k long, n long").withColumn("p", qr.binomial_tail(F.col("k"), F.col("n"), 0.05)).collect():
        exact = sum(comb(r["n"], i) * 0.05**i * 0.95 ** (r["n"] - i) for i in range(r["k"] + 1))
        assert r["p"] == pytest.approx(exact if r["k"] < 0.05 * r["n"] else 1.0, rel=1e-9)


def test_certified_rules_reject_junk_and_spare_good_documents(spark):
    good, junk = "Some plain words that differ by number {} and go on for a while here", "SOME ## {} $$ || JUNK && %% ** << >> IS HERE ## AND THERE $$"
    rows = [(k, (junk if k % 4 == 0 else good).format(k), "en") for k in range(12_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = table.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    judged = qr.judge_documents(table, labels).groupBy((F.col("doc_id") % 4 == 0).alias("junk")).agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    shares = {r["junk"]: r["kept"] for r in judged.collect()}
    assert shares[True] == 0 and shares[False] >= 1 - qr.RISK


def test_entities_match_the_plain_patterns(docs):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in re.sub("[^0-9]", "", value)]
        if kind == "card":
            doubled = [d * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return {"ip": lambda: all(int(p) <= 255 for p in value.split(".")), "phone": lambda: 8 <= len(digits) <= 15}.get(kind, lambda: True)()

    found = docs.select("doc_id", sa.entities(F.coalesce("text", F.lit(""))).alias("e")).collect()
    for row in found:
        text = texts()[row["doc_id"]]
        expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [(e["kind"], e["start"], e["end"]) for e in row["e"]] == expected
    assert sum(len(r["e"]) for r in found) >= 6


def test_terms_that_reveal_an_entity_are_masked(spark):
    # Invented people: the surname only ever stands next to the one address.
    openings = ["please ask", "yesterday we met", "the report by", "letters from", "a call with"]
    rows = [(k, f"{o} Quillfeather at q@mail.example.com about number{k}") for k, o in enumerate(openings)]
    rows += [(k, f"please ask about the report and number{k}") for k in range(10, 200)]
    clean = {r["doc_id"]: r["text"] for r in sa.sanitize_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Quillfeather" not in clean[k] and "[EMAIL]" in clean[k] for k in range(5))
    assert clean[0].startswith("please ask") and clean[50] == dict(rows)[50]


def test_terms_far_from_an_entity_are_masked_wherever_they_stand(spark):
    # Invented people: the name stands in the heading, the address in the footer, and only two documents hold them.
    body = "plain words that many other texts hold as well " * 5
    rows = [(k, f"Notes by Quillfeather\n{body}number{k} said quillfeather.\n{body}\nquillfeather@mail.example.com") for k in range(2)]
    rows += [(2, "Thistlewood once\nt@mail.example.com"), (3, "Thistlewood once\nt@mail.example.com")]  # copies are no evidence
    rows += [(k, f"Notes by others\n{body}number{k} said once") for k in range(10, 100)]
    clean = {r["doc_id"]: r["text"] for r in sa.sanitize_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k in range(2):
        assert clean[k] == f"Notes by \n{body}number{k} said .\n{body}\n[EMAIL]"
    assert clean[2] == clean[3] == "Thistlewood once\n[EMAIL]"
    assert all(clean[k] == text for k, text in rows[4:])


def test_disclosing_terms_match_brute_force(spark):
    # Made-up letters: words w0 to w59 with addresses that some of them go with.
    draw = np.random.default_rng(3)
    rows = []
    for k in range(300):
        who = int(draw.integers(0, 12))
        said = [f"w{x:03d}" for x in draw.integers(0, 60, 8)]
        address = f" é{who}x@mail.example.com" if k % 3 == 0 else ""
        if address or k % 40 == 1:  # some names also occur without the address
            said += [f"name{who}", f"Team{who // 2}", f"NAME{who}"]
        rows.append((k, " ".join(draw.permutation(said)) + address + f", nr{k}"))
    rows.append((300, rows[0][1]))
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    word = r"[^\W_]{3,}"
    plain = {k: re.sub(email, lambda m: " " * len(m[0]), t) for k, t in rows}
    terms = {k: {w.lower() for w in re.findall(word, t)} for k, t in plain.items()}
    holders, speakers = defaultdict(set), defaultdict(set)
    for k, t in rows:
        for value in re.findall(email, t):
            holders[value].add(k)
        for w in terms[k]:
            speakers[w].add(k)
    marks = defaultdict(dict)
    for held in holders.values():
        for w in set().union(*(terms[k] for k in held)):
            both = held & speakers[w]
            texts = {dict(rows)[k] for k in both}
            told = 1 + np.log(len(both) / len(speakers[w])) / np.log((len(rows) + 1) / len(held))
            if len(texts) >= sa.MIN_TEXTS and (len(held) / len(rows)) ** len(texts) <= sa.CHANCE and told >= sa.GENERALISE_AT:
                for k in both:
                    marks[k][w] = max(marks[k].get(w, ""), "removed" if told >= sa.REMOVE_AT else "general")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: [tuple(t) for t in r["terms"]] for r in sa.find_spans(table).collect()}
    expected = {
        k: sorted((marks[k][m[0].lower()], *m.span()) for m in re.finditer(word, plain[k]) if m[0].lower() in marks[k])
        for k in set().union(*holders.values())
    }
    assert got == expected and sum(map(len, expected.values())) > 50


def test_long_texts_take_time_in_proportion(spark):
    # Made-up addresses; each stands in two texts, and so do the words around it.
    body = " ".join(f"term{k}" if k % 10 else f"a{k}@mail.example.com" for k in range(100_000))
    rows = [(0, body), (1, body + " again"), *[(k, f"plain text {k}") for k in range(2, 40)]]
    began = time.monotonic()
    clean = {r["doc_id"]: r["text"] for r in sa.sanitize_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert time.monotonic() - began < 60
    assert clean[0].split() == ["[EMAIL]"] * 10_000 and clean[1] == clean[0] + " again" and clean[2] == rows[2][1]


def test_classifier_learns_from_text_alone(spark):
    root = data_set("sf0.01")
    scored = jobs.quality_scores(spark, root)
    known = scored.filter("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    assert known.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def grams(text: str) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_documents_match_brute_force(docs, monkeypatch):
    sets = {k: grams(t) for k, t in texts().items()}
    near = {k: [j for j in sets if j != k and (sets[j] == sets[k] or len(sets[j] & sets[k]) / len(sets[j] | sets[k]) >= 0.8)] for k in sets}
    for limit in (nd.GROUP_DOCS, 2):  # the second splits groups into blocks
        monkeypatch.setattr(nd, "GROUP_DOCS", limit)
        got = {r["doc_id"]: r["n_links"] for r in nd.near_duplicates(docs).collect()}
        assert got == {k: len(v) for k, v in near.items()}


def test_connected_components(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101), (102, 101)]
    found = {r["id"]: r["component"] for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("frequent", [sd.FREQUENT_DOCS, 3])  # the second spreads most runs
def test_repeated_passages_match_brute_force(docs, frequent):
    seen: set[bytes] = set()
    got = {r["doc_id"]: r for r in sd.remove_repeats(docs.repartition(8), frequent=frequent).collect()}
    for k, t in texts().items():
        data = t.encode()
        gone = np.zeros(len(data), bool)
        here = [data[i : i + 50] for i in range(len(data) - 49)]
        for i, s in enumerate(here):
            gone[i : i + 50] |= s in seen
        seen.update(here)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (got[k]["n_removed"], bytes(got[k]["kept"]), got[k]["kept_sha256"]) == (gone.sum(), kept, sha(kept))


def test_no_part_holds_all_runs_of_a_frequent_anchor(spark):
    table = spark.range(64).repartition(16).selectExpr("id as doc_id", f"concat('{NOTICE}', id) as text")
    tables = sd.shared_anchors(table, 1, 50, 20)
    runs = Counter()
    for r in sd._send_runs(table, 1, 50, tables).collect():
        runs[r["part"]] += r["runs"]
    assert max(runs.values()) < sum(runs.values()) / 2


def test_passages_meet_however_far_into_a_text_they_stand():
    data = np.random.default_rng(5).integers(97, 123, (1 << 25) + 1000, np.uint8)
    far = len(data) - 300
    data[far:] = data[:300]
    anchors, first, _ = sd.suffix_runs(data, np.array([0, len(data)]))
    near, late = (anchors[np.searchsorted(first, at + np.arange(251), side="right") - 1] for at in (0, far))
    assert (near == late).all()


def test_anchor_hashes_spread_evenly():
    """Otherwise the table of shared anchors fills up at one end, and runs that no other document holds are sent."""
    data = np.random.default_rng(6).integers(97, 123, 1 << 18, np.uint8)
    anchors, _, _ = sd.suffix_runs(data, np.array([0, len(data)]))
    share = np.bincount((anchors >> np.uint64(61)).astype(int), minlength=8) / len(anchors)
    assert share.min() > 0.1 and share.max() < 0.15


def test_one_large_part_takes_little_memory():
    def repeats(n: int) -> list[pa.RecordBatch]:
        """The second half of the runs equals the first, in other documents."""
        half = np.random.default_rng(7).integers(97, 123, n // 2 * 67, np.uint8)
        head = sd._planes(np.arange(n), 8), sd._planes(np.zeros(n, int), 4), sd._planes(np.full(n, 18), 4)
        raw = b"".join((*head, half.tobytes(), half.tobytes()))
        block = pa.compress(raw, codec="zstd", asbytes=True)
        del half, head
        tracemalloc.reset_peak()
        return list(sd._repeats([(n, len(raw), block)], 50, False))

    tracemalloc.start()
    try:
        repeats(100)  # fills the tables that all calls share
        before = tracemalloc.get_traced_memory()[0]
        (found,) = repeats(200_000)
        peak = tracemalloc.get_traced_memory()[1] - before
    finally:
        tracemalloc.stop()
    assert found["doc_id"].to_pylist() == list(range(100_000, 200_000))
    assert set(found["end"].to_pylist()) == {67}
    assert peak < 20 * 200_000 * 67, peak


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def tokenizer(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(jobs.tokenizer_file(name))


@pytest.mark.parametrize("name, end", [("byte_bpe_50k.json", 50256), ("word_bpe_49k.json", 49407)])
def test_added_tokens_in_a_text_are_single_ids(name, end):
    mixed = ["plain words", "<|endoftext|>", None, "one <|endoftext|>  two<|endoftext|>", "", "<|endoftext", "more plain words"]
    ids, lengths = piece_encoder(jobs.tokenizer_file(name)).encode(pa.array(mixed))
    got = [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])]
    assert got == [tokenizer(name).encode(t or "", add_special_tokens=False).ids for t in mixed]
    assert got[1] == [end]


def test_words_that_fit_the_cache_are_encoded_once(monkeypatch):
    monkeypatch.setattr(encoding, "CACHE_PIECES", 100)
    encoder = encoding.PieceEncoder(tokenizer("byte_bpe_50k.json"), regex.compile(encoding.BYTE_LEVEL_WORDS), keeps_space=True)
    made_up = pa.array([" ".join(f"w\u00f6rd{chr(97 + i % 26)}{chr(97 + i // 26)}." for i in range(60))])
    first, _ = encoder.encode(made_up)
    assert first.tolist() == tokenizer("byte_bpe_50k.json").encode(made_up[0].as_py(), add_special_tokens=False).ids
    monkeypatch.setattr(encoder, "_encode_pieces", None)  # nothing is left to encode
    assert encoder.encode(made_up)[0].tolist() == first.tolist()


def test_marks_and_line_breaks_do_not_make_new_words(monkeypatch):
    plain = tokenizer("byte_bpe_50k.json")
    encoder = encoding.PieceEncoder(plain, regex.compile(encoding.BYTE_LEVEL_WORDS), keeps_space=True)
    encoder.encode(pa.array(["The anhe thonre.\nWherer delow"]))  # made up for the test
    monkeypatch.setattr(encoder, "_encode_pieces", None)  # every word is known by now
    mixed = "The thonre, anhe\nWherer. delow!"
    assert encoder.encode(pa.array([mixed]))[0].tolist() == plain.encode(mixed, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_odd_spaces_and_line_breaks(name):
    ends = ["a", "B.", "\u6f22", "\u00e9,", "7", "'s", "?!", "\uffff", "\ufffe", ""]
    gaps = ["\n", " \n", "\n ", "\n\n", "\n\n\n", " ", "  ", "\t\n", "\r\n", "\u00a0\n"]
    mixed = [a + gap + b for a in ends for gap in gaps for b in ends]
    ids, lengths = piece_encoder(jobs.tokenizer_file(name)).encode(pa.array(mixed))
    got = [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])]
    assert got == [e.ids for e in tokenizer(name).encode_batch_fast(mixed, add_special_tokens=False)]


def test_token_files_restore_all_ids(spark, docs, scratch):
    tf.write_token_files(docs, f"{scratch}/t", jobs.tokenizer_file("byte_bpe_50k.json"), segment_ids=500)
    rows = sorted(tf.read_token_files(spark, f"{scratch}/t").collect(), key=lambda r: r["start"])
    plain, at = tokenizer("byte_bpe_50k.json"), 0
    assert [r["doc_id"] for r in rows] == sorted(texts())
    for r in rows:
        ids = [*plain.encode(texts()[r["doc_id"]], add_special_tokens=False).ids, 0]
        assert (r["ids"], r["start"], r["ids_crc32"]) == (ids, at, crc(ids))
        at += len(ids)


def test_damaged_segments_are_noticed():
    ids = np.arange(70_000, dtype=np.uint32) % 977
    segment = tf.encode_segment(ids)
    assert (tf.decode_blocks(segment, [1]) == ids[tf.BLOCK_IDS :]).all()
    words = bytearray(segment["words"])
    words[10] ^= 1
    with pytest.raises(ValueError):
        tf.decode_blocks(segment | {"words": bytes(words)})


def test_packing_holds_every_token_once(docs):
    plain, pieces, sequences = tokenizer("word_bpe_49k.json"), defaultdict(list), defaultdict(list)
    for r in pk.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), capacity=64, batch_sequences=8).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for k, t in texts().items():
        ids = [*plain.encode(t, add_special_tokens=False).ids, 1]
        assert sum((r["ids"] for r in sorted(pieces[k], key=lambda r: r["start"])), []) == ids
    for members in sequences.values():
        ends = 0
        for r in sorted(members, key=lambda r: r["offset"]):
            assert r["offset"] == ends
            ends += r["length"]
        assert ends <= 64


def test_sentencepiece_ids_equal_the_library_s(docs):
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    assert sc.check_parity(list(texts().values()), model) == []
    encoded = sc.encode_documents(docs, model)
    assert {r["doc_id"]: r["text"] for r in sc.decode_documents(encoded, model).collect()} == texts()


OPERATORS = {
    "copies": lambda d, lab: ed.find_exact_copies(d),
    "lines": lambda d, lab: ld.drop_shared_lines(d),
    "rules": lambda d, lab: qr.judge_documents(d, lab),
    "classifier": lambda d, lab: qm.score_quality(d, lab),
    "personal data": lambda d, lab: sa.sanitize_documents(d),
    "similar": lambda d, lab: nd.near_duplicates(d),
    "passages": lambda d, lab: sd.remove_repeats(d),
    "pieces": lambda d, lab: sc.round_trip(d, jobs.tokenizer_file("piece_bpe_32k.model")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, odd_rows, empty, name):
    labels = spark.createDataFrame([(6, 1), (6, None), (None, 0), (8, 0)], "doc_id long, quality int")
    assert OPERATORS[name](odd_rows, labels).count() == len(TEXTS) + 3
    assert OPERATORS[name](empty, labels.limit(0)).count() == 0


def test_pipeline_ends_in_packed_documents(spark):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, data_set("sf0.001"))
    assert packed.agg(F.max("offset")).first()[0] < 2048
    assert 0 < packed.select("doc_id").distinct().count() <= 200
    assert os.path.basename(corpus_pipeline.__file__) == "corpus_pipeline.py"
