"""Corpus operators against brute-force versions, round trips and held-out documents, odd rows included."""

import datetime as dt
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from factsheets.llm import decontamination, language_id, line_dedup, near_dedup, neighbours, packing, pseudonyms, suffix_dedup, text, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, hash long, size int"
SYLLABLES = {"xx": ["ka", "lo", "mi", "tu", "ra"], "yy": ["ben", "dorf", "stig", "welt", "grun"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, a shared passage, nulls, blanks and one long text."""
    rng = random.Random(5)
    passage = sentence(rng, "xx", 30)
    made = [sentence(rng, "xx" if i % 2 else "yy", rng.randint(5, 150)) for i in range(60)]
    made += [made[3]] * 4 + [made[8] + " extra", made[9] + "\n" + passage, passage + " " + made[11]]
    made += [None, "", "  \n ", "123 456", "one two", "é ü ñ " * 40, sentence(rng, "yy", 6000)]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("xx" if i % 2 else "yy") if i < 60 else None, f"s{i % 3}" if i % 7 else None, 0, i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_pseudonyms_keep_format_and_links(spark):
    # Numbers, addresses and keys are made up for the test.
    text = "a.b1@mail.example 4539-1488-0343-6467 4539148803436467 10.1.2.3 2024-02-29 +1 (212) 555-0100 4539148803436468 end"
    rows = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in pseudonyms.pseudonymize(rows, "key").collect()}
    new = got[1]["text"]
    assert got[2]["text"] == new and got[3]["text"] is None and got[4]["text"] == ""
    shape = lambda t: re.sub(r"\d+", "0", t)
    assert re.sub("[a-z]", "a", shape(new)) == re.sub("[a-z]", "a", shape(text))
    old_parts, parts = text.split(" "), new.split(" ")
    assert parts[1].replace("-", "") == parts[2] != old_parts[2] and parts[8] == old_parts[8]
    assert all(parts[i] != old_parts[i] for i in (0, 1, 2, 3, 4, 7)) and got[1]["n_replaced"] == 6


def test_number_permutation_is_one_to_one(spark):
    numbers = spark.range(15 * 7).select(pseudonyms.permuted_number(F.col("id"), (15, 7), "k", "t").alias("n"))
    assert sorted(r["n"] for r in numbers.collect()) == list(range(105))


def test_repeated_passages(docs, texts):
    seen, want = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), [data[k : k + 50] for k in range(len(data) - 49)]
        for k, part in enumerate(own):
            if part in seen:
                gone[k : k + 50] = b"\1" * 50
        seen |= dict.fromkeys(own)
        kept = bytes(x for x, y in zip(data, gone) if not y)
        want[i] = (len(data), len(data) - len(kept), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest())
    got = suffix_dedup.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got} == want


def test_words_are_encoded_as_in_whole_texts():
    encoder = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), remember=2000)
    parts = ["it's", "'S.", "e\u0301.", "a\u0301", "\u2019.", "3.4.", "<|endoftext|>.", "\t", "__", "x\u2019>", " ", "\n", "don't,", "\x1c."]
    for seed in range(300):
        text = "".join(np.random.default_rng(seed).choice(parts, 30))
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_are_encoded_together():
    encoder = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole, calls = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return whole.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    # Words made up for the test; some change their length or kind in lower case.
    texts = ["", "zorblat quinx", "\u0130zmirq \u01c5ab", "\xaa\xba x\xb2 \u1100\u1161", "quinx, zorb3lat"] * 20
    want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want
    assert len(calls) <= 2


def test_packing(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs).collect()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want = [(at, len(ids[at : at + 4096]), zlib.crc32(np.array(ids[at : at + 4096], "<u4").tobytes())) for at in range(0, len(ids), 4096)]
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in sorted(rows, key=lambda r: r["piece"]) if r["doc_id"] == i] == want
    for number in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == number), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 4096
    assert len({r["sequence_id"] for r in rows}) >= packing.lower_bound(np.array([r["length"] for r in rows]))


def test_partitions_exchange_pieces(spark):
    rng = random.Random(1)
    pieces = spark.createDataFrame([(i, 0, rng.randint(1, 3000)) for i in range(900)], "doc_id long, piece int, length long")
    packed = packing.pack_pieces(pieces, per_partition=100)
    together = packing.best_fit_decreasing(np.array([r["length"] for r in pieces.collect()]))[2]
    assert packed.count() == 900 and packed.select("sequence_id").distinct().count() <= 1.02 * len(together) + 1


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 16))
    x[50:60] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (950, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, tables=20, probes=12).collect()
    unit, found = x / np.linalg.norm(x, axis=1)[:, None], 0
    for q in range(0, 400, 50):
        score = unit @ unit[q]
        want = [i for i in sorted(range(400), key=lambda i: (-round(score[i], 12), i)) if i != q][:5]
        own = [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q]
        assert len(own) == 5
        found += len(set(own) & set(want))
    assert found >= 36 and {r["query_id"] for r in got} == set(range(0, 400, 50))


def test_most_neighbours_are_found_among_distant_vectors(spark):
    x = np.random.default_rng(4).normal(size=(500, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 5 == 0).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    want = {(q, int(i)) for q in range(0, 500, 5) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(found & want) >= 0.93 * len(want)


def test_near_duplicates(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_contamination(spark, docs, texts):
    items = [(1, texts[20]), (2, " ".join(texts[21].split()[2:30])), (3, "one two"), (4, None), (5, "!"), (1, texts[20]), (7, "not there at all")]
    windows = {}
    for item, text in items:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(item))
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if tuple(words[at : at + n]) in windows:
                    found |= windows[tuple(words[at : at + n])]
                    hit |= set(range(at, at + n))
        want[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    got = decontamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in got} == want


def test_no_two_dates_share_a_pseudonym(spark):
    days = [dt.date(2000, 1, 1) + dt.timedelta(i) for i in range(0, 7305, 2)]
    dates = sorted({d.strftime(form) for d in days for form in ("%m/%d/%Y", "%d/%m/%Y", "%d.%m.%Y", "%Y-%m-%d")})
    rows = pseudonyms.pseudonymize(spark.createDataFrame([(d,) for d in dates], "text string").repartition(4), "k").collect()
    assert len({r["text"] for r in rows}) == len(dates)
    assert Counter(re.sub(r"\d", "0", r["text"]) for r in rows) == Counter(re.sub(r"\d", "0", d) for d in dates)


def test_numbers_and_dates_in_other_notations(spark):
    # These numbers are made up for the test.
    found = ["+49 30 90182000", "+12125550100", "2125550100", "31.12.2024", "+44 20 7946 0958", "(212) 555-0100"]
    other = ["1700000000", "1.12.2024.7", "10.12.2024.7", "12345", "99.99.2024", "+1 234"]
    rows = spark.createDataFrame([(f"a {v}. b", v in found) for v in found + other], "text string, personal boolean")
    for before, after in zip(rows.collect(), pseudonyms.pseudonymize(rows, "k").collect()):
        assert (after["n_replaced"] == 1 and after["text"] != before["text"]) == before["personal"], before
        assert re.sub(r"\d", "0", after["text"]) == re.sub(r"\d", "0", before["text"])


def test_languages_of_held_out_documents(docs):
    network = language_id.train_on(docs.where("doc_id % 3 != 0"))
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs, network).collect()}
    held = [i for i in range(60) if i % 3 == 0]
    assert sum(got[i]["lang_pred"] == ("xx" if i % 2 else "yy") for i in held) >= 0.9 * len(held)
    assert [got[i]["lang_pred"] for i in (67, 68, 69, 70)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language_id.train_on(docs.where("lang IS NULL")) is None


def test_archives_and_salvage(spark, tmp_path):
    page = "<p>" + "long enough to be archived once " * 9
    pages = [(3, "http://a.test/ x", page), (1, None, page), (2, "b", "short"), (4, "b", "short"), (5, "c", None), (6, "d", page + "ü")]
    made = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/w")
    got = {r["record_id"]: r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    for number, _, html in pages:
        data, r = (html or "").encode(), got[f"<urn:page:{number}>"]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert r["warc_type"] == ("revisit" if number == 3 else "response") and (number == 3 or bytes(r["payload"]) == data)
    assert got["<urn:page:3>"]["refers_to"] == "<urn:page:1>"
    # Damage one record and cut off the last: the others are still read.
    data = bytearray((tmp_path / "w" / made.first()["file"]).read_bytes())
    whole = list(warc.read_records(bytes(data)))
    data[whole[1]["offset"] + 30] ^= 255
    found = list(warc.read_records(bytes(data[:-5])))
    assert [r["kind"] for r in found] == ["record", "gap", "record", "record", "record", "gap"]
    assert sum(r["length"] for r in found) == len(data) - 5


def test_boilerplate_lines(spark):
    rows = [(i, f"menu\nown line {i}\n\nmore {i}", "a") for i in range(20)] + [(20, "menu", "a"), (21, "menu\nx", "b"), (22, None, "a"), (23, "menu", None), (24, "", "a")]
    got = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[3]["text"] == "own line 3\n\nmore 3" and (got[3]["n_lines"], got[3]["n_dropped"]) == (4, 1)
    assert [got[i]["text"] for i in (20, 21, 22, 23, 24)] == ["", "menu\nx", None, "menu", ""]


def test_boilerplate_lines_of_a_small_site(spark):
    rows = [(i, f"own line {i}" + "\nnotice" * (i < 2) + "\nmenu" * (i > 5), "a") for i in range(10)]
    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {i: f"own line {i}" for i in range(10)}


def test_rare_copied_languages_are_learned(spark):
    rows = [(f"{word} " * 40, word) for word in ("ka", "ben", "zu", "wo") for _ in range(900)]
    network = language_id.train_on(spark.createDataFrame(rows, "text string, lang string"), per_language=1)
    assert network.labels == ["ben", "ka", "wo", "zu"]


def test_benchmark_without_words(spark, docs):
    for items in ([], [(1, None), (2, " . ")]):
        found = decontamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"))
        assert found.where("contaminated OR n_hit > 0").count() == 0 and found.count() == docs.count()


def test_bit_filter(spark):
    rows, ids = spark.range(5000).withColumnRenamed("id", "doc"), spark.range(0, 5000, 7).withColumnRenamed("id", "doc")
    kept = {r["doc"] for r in text.perhaps_among(rows, "doc", ids).collect()}
    assert set(range(0, 5000, 7)) <= kept and len(kept) < 800
    assert sorted(r["doc"] for r in text.without_ids(rows, "doc", ids).collect()) == [i for i in range(5000) if i % 7]


def test_pipeline_keeps_columns_and_clean_documents(spark, docs, texts, tmp_path):
    spark.createDataFrame([(1, texts[20])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert ids == {r["doc_id"] for r in kept.collect()}
    assert not ids & {20, 60, 61, 62, 63, 67, 68, 69, 70} and {3, 5, 12, 30} <= ids
