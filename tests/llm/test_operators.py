"""Operators against brute-force versions, exact round trips and held-out accuracy.

All texts and pages in here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from macroseries.llm import (exact_dedup, language_id, mixing, packing, quality_model, quality_rules, simhash,
                             substring_dedup, url_filter, warc)
from macroseries.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    words = [a + b for a in ("sol", "mar", "ten", "ru", "ka") for b in ("", "do", "ly", "ing", "é")]
    def some(n):
        return " ".join(rng.choice(words) for _ in range(n))
    shared = some(45)
    texts = [some(rng.randint(1, 90)) for _ in range(25)]
    texts += [f"{some(7)} {shared} {some(rng.randint(0, 30))}" for _ in range(12)]
    texts += [texts[0], texts[0].upper(), texts[3], shared + " " + shared, "a b c d e " * 40, some(6000)]
    texts += [None, "", " \t\n\x0b", "line\nline\n\nother\nline", "## ** $$ | a", "12 34 !?", "x\x1cy\xa0z <|endoftext|>"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, ("en", "fr", None)[k % 3], ("a", "a", "a", "b", None, "c")[k % 6], 0)
            for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Repeated rows, rows without id, and extra columns named like the operators' own."""
    rows = [(1, "one two three", "en", "a", 0), (1, "one two three", "en", "a", 0), (None, "one two three", None, None, 0),
            (None, None, None, None, None), (2, "", "fr", "b", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.select("*", *(F.lit(7).alias(c) for c in ("key", "size", "hits", "print", "bucket", "target", "k", "kept")))


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def texts_by_id(docs) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_quality_counts_match_brute_force(docs):
    got = {r["doc_id"]: r for r in quality_rules.quality_verdicts(docs).collect()}
    for k, text in texts_by_id(docs).items():
        words = [w.decode() for w in tokens(text)]
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {i + j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)} if len(words) < 500 else set()
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        r = got[k]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert r["n_symbols"] == sum((text or "").count(c) for c in "#*$%&|<>")
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        if len(words) < 500:
            assert r["n_repeat_words"] == len(covered)
        assert r["base_failed"] == (len(words) < 10 or 100 * r["n_repeat_words"] > 20 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_rule_order_follows_rejections_per_second_and_keeps_the_verdict(docs):
    rules = quality_rules.default_rules()
    measured = {r.name: (1.0, 0.1 * k) for k, r in enumerate(rules)}
    assert [r.name for r in quality_rules.order_rules(rules, measured)] == [r.name for r in reversed(rules)]
    rows = quality_rules.text_statistics(docs)
    a, b = quality_rules.rejected_by(rules), quality_rules.rejected_by(rules[::-1])
    assert rows.where(a.isNull() != b.isNull()).isEmpty()


def test_a_dear_rule_comes_after_a_cheap_one_that_rejects_as_much(spark):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 50).alias("text"))
    even = F.col("doc_id") % 2 == 0
    digests = F.aggregate(F.sequence(F.lit(1), F.lit(60)), F.col("text"), lambda t, _: F.sha2(t, 256))
    rules = [quality_rules.Rule("a dear one", even & (digests != "")), quality_rules.Rule("b cheap one", even)]
    measured = quality_rules.measure_rules(rows, rules)
    assert [round(rejected, 3) for _, rejected in measured.values()] == [0.5, 0.5]
    assert measured["a dear one"][0] > 3 * measured["b cheap one"][0]
    assert [r.name for r in quality_rules.order_rules(rules, measured)] == ["b cheap one", "a dear one"]


@pytest.mark.parametrize("chunk_hash", [F.xxhash64, lambda c: F.length(c).cast("long")])
def test_exact_copies_match_brute_force_even_if_hashes_clash(docs, chunk_hash):
    low = {k: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for k, t in texts_by_id(docs).items()}
    for r in exact_dedup.exact_copies(docs, chunk_hash).collect():
        same = [k for k in low if low[k] == low[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), max(same) == r["doc_id"])
        assert r["text_sha256"] == hashlib.sha256(low[r["doc_id"]].encode()).hexdigest()


@pytest.mark.parametrize("crowded", [64, 1])
def test_close_prints_connect_what_all_pairs_connect(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(1)
    prints = {0, -1}
    for _ in range(12):
        center = rng.getrandbits(64)
        for _ in range(9):
            center ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
            prints.add(center - (1 << 64) if center >> 63 else center)
    want = {p: p for p in prints}
    def root(p):
        while want[p] != p:
            p = want[p]
        return p
    for a, b in itertools.combinations(sorted(prints), 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
            want[max(root(a), root(b))] = min(root(a), root(b))
    links = simhash.close_prints(spark.createDataFrame([(p,) for p in prints], "print long"))
    got = {r["vertex"]: r["component"] for r in connected_components(links).collect()}
    assert {p: got.get(p, p) for p in prints} == {p: root(p) for p in prints}


def test_fingerprints_by_definition(docs):
    from xxhash import xxh64_intdigest
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    for k, text in texts_by_id(docs).items():
        words = [w.lower() for w in tokens(text)]
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(g, 42) for g in grams]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[k]["fingerprint"] == f"{want:016x}"
    assert rows[0]["component_id"] == rows[37]["component_id"] == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in connected_components(chain).collect()} == {0}


def test_mix_meets_its_targets(docs, spark):
    rows = mixing.mix(docs).collect()
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(5)).collect())
    texts, source = texts_by_id(docs), {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes = {}
    for r in rows:
        assert r["size"] == len(tokens(texts[r["doc_id"]])) and r["taken"] in (0, r["size"], 2 * r["size"])
        sizes[source[r["doc_id"]]] = sizes.get(source[r["doc_id"]], 0) + r["size"]
    order, target = ["a", "b", "c", None], {}
    weight, rest, open_ = dict(zip(order, (5, 2, 1, 5))), 1.5 * sum(sizes.values()), set(order)
    while open_:  # the plain way: cut what is above its cap, deal out again
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in full} or {s: level * weight[s] for s in open_}
        rest, open_ = rest - sum(2 * sizes[s] for s in full), open_ - full if full else set()
    for s in order:
        own = [r for r in rows if source[r["doc_id"]] == s]
        assert own[0]["target"] == pytest.approx(target[s]) and own[0]["source_size"] == sizes[s]
        assert abs(sum(r["taken"] for r in own) - target[s]) <= max(r["size"] for r in own)


def test_packing_is_an_exact_round_trip(docs, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 3000)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for k, t in texts_by_id(docs).items()}
    pieces = sorted(packing.pack(docs, TOKENIZER, 512).collect())
    at, filled = dict.fromkeys(ids, 0), {}
    for p in pieces:
        own = np.array(ids[p["doc_id"]][p["start"]:p["start"] + p["length"]], "<u4")
        assert p["start"] == at[p["doc_id"]] and p["doc_tokens"] == len(ids[p["doc_id"]])
        assert p["ids_crc32"] == zlib.crc32(own.tobytes()) and len(own) == p["length"] > 0
        at[p["doc_id"]] += p["length"]
        filled.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert at == {k: len(v) for k, v in ids.items()}
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512 and end & (end - 1) == 0


def test_windows_follow_the_shares_and_carry_deficits():
    left = np.array([60_000, 30_000, 10_000])
    share, given = left / left.sum(), np.zeros(3)
    for k, taken in enumerate(packing.fill_windows(left, share, np.zeros(3), 2048), 1):
        for q, n in taken:
            given[q] += n
        if k < 45:
            assert np.abs(given - share * 2048 * k).max() <= 2 * packing.LEAST_PIECE


@pytest.mark.parametrize("batch, bucket", [(1_000_000, 2_000_000), (150, 300)])
def test_repeated_passages_match_brute_force(docs, monkeypatch, batch, bucket):
    monkeypatch.setattr(substring_dedup, "BATCH_WORDS", batch)
    monkeypatch.setattr(substring_dedup, "BUCKET_WORDS", bucket)
    seen, want = set(), {}
    for k, text in sorted(texts_by_id(docs).items()):
        words = tokens(text)
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        want[k] = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    got = {r["doc_id"]: r for r in substring_dedup.without_repeats(docs).collect()}
    assert {k: r["kept_text"] for k, r in got.items()} == want
    assert all(r["n_words"] - r["n_removed"] == len(want[k].encode().split()) for k, r in got.items())


def test_a_frequent_window_spreads_over_the_buckets():
    ids = np.arange(8000)
    rows = [r for t in substring_dedup.packed(ids, ids * 0, np.full(8000, 5, np.uint64), None, 8) for r in t.to_pylist()]
    sizes = [len(r["ids"]) // 8 for r in rows]
    assert sum(sizes) == 8000 and max(sizes) < 2000


def test_archives_round_trip_and_repeat(spark, tmp_path):
    big = "<p>" + "x" * 200
    rows = [(5, "http://a/ b\n", big), (3, "http://a", big), (7, None, None), (7, None, None), (None, "u", big),
            (2**60, "v", "é" * 60), (2**60 + 1, "v", "é" * 60), (9, "u", "short"), (10, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    files = []
    for run in ("one", "two"):
        manifest = warc.write_archives(pages.repartition(len(run)), f"{tmp_path}/{run}", 400, 300)
        files.append(sorted(map(tuple, manifest.collect())))
    assert files[0] == files[1] and len(files[0]) > 2
    got = warc.read_archives(manifest, f"{tmp_path}/two").collect()
    assert sorted((str(r["page_id"]), r["payload_digest"]) for r in got) == sorted(
        (str(i), hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in rows)
    assert {(r["page_id"], r["refers_to"]) for r in got if r["record_type"] == "revisit"} == {
        (5, 3), (None, 3), (2**60 + 1, 2**60)}


def test_archives_of_dense_ids_and_one_far_away(spark, tmp_path):
    pages = spark.range(200).union(spark.range(2**60, 2**60 + 1)).select(
        F.col("id").alias("page_id"), F.lit("u").alias("url"), F.col("id").cast("string").alias("html"))
    manifest = warc.write_archives(pages, f"{tmp_path}/dense", 10_000).collect()
    assert sum(r["records"] for r in manifest) == 201 and max(r["records"] for r in manifest) <= 40


def test_files_roll_inside_ranges_and_are_read_by_many_tasks(spark, tmp_path, monkeypatch):
    """All sizes are a 2,000th of the usual ones, in the usual ratios."""
    for name in ("LEAST_RANGE", "MOST_RANGE"):
        monkeypatch.setattr(warc, name, warc.MOST_RANGE // 2000)
    pages = spark.range(700).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(90)), lambda k: F.repeat(F.sha2(F.concat("id", k).cast("string"), 256), 2)), " ").alias("html"))
    manifest = warc.write_archives(pages, f"{tmp_path}/roll", file_bytes=warc.FILE_BYTES // 2000)
    parts = [r["name"].split("-")[1] for r in manifest.collect()]
    assert len(set(parts)) > 1 and all(parts.count(p) > 1 for p in parts)
    got = warc.read_archives(manifest, f"{tmp_path}/roll")
    assert got.select("page_id").distinct().count() == 700 and got.rdd.getNumPartitions() == len(parts)


def test_archives_of_no_pages(spark, tmp_path):
    manifest = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert manifest.count() == 0 and warc.read_archives(manifest, f"{tmp_path}/none").count() == 0


def test_url_rules(spark):
    rows = [(1, "https://A.net/x?y"), (2, "http://net"), (3, "http://planet/"), (4, "x://www.example.net/en/1#t"),
            (5, "http://example.com/de/"), (6, "http://b.org/fr/a/b"), (7, None), (8, "no scheme"),
            (9, "http://casino-win.example.com/en/1"), (10, "http://www.library.example.com/en/1")]
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.url_verdicts(
        spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got[1] == ("a.net", "/x", "net/", "block") and got[2][:3] == ("net", "", None)
    assert got[3][2] is None and got[4][2:] == ("example.net/en/", "allow")
    assert got[5][2:] == ("example.com/de/", "block") and got[6] == ("b.org", "/fr/a/b", "org/fr/", "allow")
    assert got[7][:3] == got[8][:3] == ("", "", None)
    assert (got[9][3], got[10][3]) == ("block", "allow")


# Well-known ordinary sites, and unwanted ones that are real or made up in their manner.
ORDINARY_SITES = """stackoverflow.com adobe.com mozilla.org dropbox.com slack.com zoom.us linkedin.com pinterest.com cloudflare.com
digitalocean.com heise.de tagesschau.de lefigaro.fr elmundo.es corriere.it yale.edu princeton.edu columbia.edu kyoto-u.ac.jp
unicef.org amnesty.org nationalgeographic.com smithsonianmag.com britannica.com merriam-webster.com jamieoliver.com
bbcgoodfood.com rei.com patagonia.com lego.com nintendo.com steampowered.com hotels.com expedia.com britishmuseum.org
rijksmuseum.nl epa.gov nps.gov irs.gov canada.ca""".split()
UNWANTED_SITES = """casino-win.example.com free-bets.example.com ads-track.example.com spam-farm.example.com cheap-pills.example.com
adult-x.example.com paddypower.com tube8.com adserve-network.com slots-heaven.net levitra-pharmacy.biz sexcams-online.net
instant-loans-cash.com lotto-jackpot-spins.com""".split()


def test_verdicts_on_sites_not_learned_from(spark, small_tables):
    assert not {*ORDINARY_SITES, *UNWANTED_SITES} & {*url_filter.UNWANTED, *url_filter.ORDINARY}
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    assert sum(model.blocks(host, "/en/1") for host in ORDINARY_SITES) <= 0.1 * len(ORDINARY_SITES)
    assert sum(model.blocks(host, "/en/1") for host in UNWANTED_SITES) >= 0.6 * len(UNWANTED_SITES)
    assert not model.blocks("", "")
    pages = spark.read.parquet(f"{small_tables}/pages.parquet")
    got = url_filter.url_verdicts(pages, rules=()).select("host", "verdict").collect()
    learned = {part for host in url_filter.UNWANTED for part in host.replace("-", ".").split(".")[:-1]}
    unwanted = {"casino-win", "free-bets", "ads-track", "spam-farm", "cheap-pills", "adult-x"}
    assert not learned & {part for name in unwanted for part in name.split("-")}
    ordinary = [r["verdict"] for r in got if not any(name in r["host"] for name in unwanted)]
    assert ordinary.count("block") < 0.05 * len(ordinary)


def test_language_of_held_out_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    got = language_id.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert got.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(docs):
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs).collect()}
    for k, text in texts_by_id(docs).items():
        assert (got[k]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= got[k]["score"] <= 1


def test_quality_of_held_out_documents(spark, small_tables):
    labels = spark.read.parquet(f"{small_tables}/labels.parquet")
    got = quality_model.quality_scores(spark.read.parquet(f"{small_tables}/documents.parquet"), labels)
    right = got.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.9


OPERATORS = {
    "quality_rules": quality_rules.quality_verdicts, "exact": exact_dedup.exact_copies, "simhash": simhash.near_duplicates,
    "mixing": mixing.mix, "packing": lambda d: packing.pack(d, TOKENIZER), "passages": substring_dedup.without_repeats,
    "language": language_id.identify_languages,
    "quality_model": lambda d: quality_model.quality_scores(d, d.select("doc_id", F.lit(1).alias("quality"))),
    "urls": lambda d: url_filter.url_verdicts(d.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), "n_chars")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_and_odd_tables(odd_docs, name):
    assert OPERATORS[name](odd_docs.limit(0)).count() == 0
    assert OPERATORS[name](odd_docs).count() >= odd_docs.count()


def test_pipeline_stages_on_odd_and_empty_documents(spark, docs, odd_docs):
    for given in (docs, odd_docs, docs.limit(0)):
        rows = given
        for name, stage in corpus_pipeline.STAGES:
            before, rows = rows, stage(spark, rows, "").cache()
            assert name == "packing" or rows.columns == given.columns
            assert name in ("mixing", "packing") or rows.count() <= before.count()


def test_documents_stay_when_no_language_can_be_learned(spark, docs):
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.name_languages(spark, unnamed, "").collect()}
    assert got == {k: None for k, text in texts_by_id(docs).items() if any(c.isalpha() for c in text or "")}


def test_stages_tell_rows_with_the_same_id_apart(spark):
    def left(stage, *rows):
        given = spark.createDataFrame([(i, text, "en", "a", 0) for i, text in rows], SCHEMA)
        return sorted((str(r["doc_id"]), r["text"]) for r in stage(spark, given, "").collect())

    one, other = "one two three four", "quite another text of six words"
    assert left(corpus_pipeline.drop_exact_copies, (5, one), (6, one), (5, other), (None, other), (6, one)) == [
        ("5", other), ("6", one)]
    near = one.replace(" ", "  ")  # the same words
    assert left(corpus_pipeline.drop_near_copies, (4, one), (5, near), (5, other), (None, other + " ")) == [
        ("4", one), ("5", other)]
    assert len(left(corpus_pipeline.drop_near_copies, (None, one), (None, near))) == 1
    # One source is to have 1.5 times its words.
    assert len(left(corpus_pipeline.mix_sources, *((None, f"{one} {k}") for k in range(40)))) == 60
