"""Corpus operators against brute-force versions; all rows are made up here."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm import (components, decontamination, fingerprints, html_text, license_scan, near_duplicates, packing,
                           quality, repeats, sharding, url_filter)

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ré") for b in ("ra", "so", "ti", "un", "ve", "ß")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, odd and very long texts."""
    rng = random.Random(3)
    rows = [prose(rng, rng.randint(8, 150)) for _ in range(40)]
    rows += rows[:5]
    for base in rows[5:15]:
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        rows.append(" ".join(words))
    passage = prose(rng, 40)
    rows += [f"{prose(rng, 20)}. {passage} {prose(rng, 15)}" for _ in range(8)]
    rows += [None, "", " \t ", "one", "ONE", "two words", "x" * 3000, prose(rng, 30_000)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with extra columns named like columns of the operators."""
    rows = [(i, t, "a", i, "b") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, shingles string, size int, root string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def capitals(text):
    return re.sub("[a-z]", lambda m: m[0].upper(), text)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles_of(text):
    words = words_of(text)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected_groups(texts):
    sets = {i: shingles_of(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == expected_groups(texts)


def test_large_group_is_linked_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rng = random.Random(8)
    base = prose(rng, 60).split()
    texts = {}
    for i in range(40):  # each changes a few words of the one before, so that the ends differ much
        base[rng.randrange(60)] = f"edit{i}"
        texts[i] = " ".join(base)
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(df).collect()}
    assert found == expected_groups(texts)


def test_pages_of_one_template_do_not_all_meet(spark, monkeypatch):
    """Four times the pages that share a template, but are no duplicates, make about four times the work."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    compared = []
    places = near_duplicates._links

    def count(texts, batches):
        compared.append(batches.count())
        return places(texts, batches)

    monkeypatch.setattr(near_duplicates, "_links", count)
    rng = random.Random(15)
    template, work = prose(rng, 120), []
    for pages in (150, 600):
        texts = {i: f"{template} " + " ".join(f"own{rng.randrange(10**9)}" for _ in range(50)) for i in range(pages)}
        texts[pages] = texts[3] + " more"  # one real copy among them
        df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
        found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(df).collect()}
        assert found == {**{i: i for i in texts}, pages: 3}
        work.append(sum(compared))
        compared.clear()
    assert work[1] <= 5 * work[0]


def test_near_duplicates_of_nothing_and_of_repeated_or_missing_keys(spark, empty):
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "g h"), (None, None)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True)]


def test_rows_with_repeated_or_missing_keys_are_dropped_one_by_one(spark):
    rng = random.Random(10)
    one, two, three, item = (prose(rng, 30) for _ in range(4))
    rows = [(1, one, "a"), (1, one, "a"), (1, two, "b"), (None, two, "c"), (None, three, "d"), (None, three, "d"),
            (None, None, "e"), (2, None, "f")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)
    kept = near_duplicates.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.source for r in kept.collect()) == ["a", "b", "d", "e", "f"]

    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    leaks = spark.createDataFrame([(None, item), (None, one), (3, item), (3, two)], "doc_id bigint, text string")
    assert {r.text for r in decontamination.without_items(leaks, benchmark).collect()} == {one, two}

    shared = spark.createDataFrame([(1, one), (2, f"{two} {one}"), (2, None)], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.text or "") for r in repeats.cut_texts(shared).collect()) == [(1, one), (2, ""), (2, f"{two} ")]


def test_fewest_matches_keep_similar_pairs():
    assert near_duplicates.fewest_matches(25) < near_duplicates.fewest_matches(200) < 150
    rng = np.random.default_rng(0)
    lost = sum((rng.random(200) < 0.75).sum() < near_duplicates.fewest_matches(200) for _ in range(2000))
    assert lost <= 2


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7000, 7000)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.root for r in found} == {
        **{i: 0 for i in range(31)}, **{100 + i: 100 for i in range(20)}, 7000: 7000}


@pytest.mark.parametrize("crowded, batch", [(5_000, 10_000), (1, 10_000), (1, 7), (8, 7)])
def test_repeats_match_all_strings(spark, docs, texts, crowded, batch):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    owner = {}
    for i, b in raw.items():
        for at in range(len(b) - 49):
            owner.setdefault(b[at:at + 50], i)
    expected = {}
    for i, b in raw.items():
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - 49):
            if owner[b[at:at + 50]] < i:
                gone[at:at + 50] = True
        expected[i] = (bytes(np.frombuffer(b, np.uint8)[~gone]), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, batch)
    try:
        found = repeats.remove_repeats(docs, crowded=crowded)
        assert found.columns == [*docs.columns, "kept", "n_removed", "n_spans"]
        assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found.collect()} == expected
    finally:
        spark.conf.set(size, before)


def test_cut_texts_keeps_whole_characters_columns_and_null(spark, empty):
    shared = "é" * 40
    rows = [(1, f"a{shared}b", 42), (2, f"è{shared}ç", 42), (3, None, None), (None, shared, 40)]
    found = repeats.cut_texts(spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, f"a{shared}b", 42), (2, "èç", 2), (3, None, None), (None, shared, 40)], key=str)
    assert repeats.cut_texts(empty).count() == 0


def test_deep_shallow_ranks_sort_strings():
    rng = np.random.default_rng(1)
    strings = rng.integers(97, 99, (400, 50), dtype=np.uint8)
    strings[100:300] = strings[rng.integers(0, 5, 200)]
    strings[200:300, 30:] = rng.integers(97, 99, (100, 20))
    rank = repeats.deep_shallow_ranks(strings)
    order = sorted({bytes(s) for s in strings})
    groups = {r: {bytes(s) for s in strings[rank == r]} for r in set(rank.tolist())}
    assert [groups[r] for r in sorted(groups)] == [{s} for s in order]


def test_benchmark_items_are_found_exactly_where_they_are(spark, empty):
    rng = random.Random(5)
    items = [(i, prose(rng, n)) for i, n in enumerate((3, 12, 40, 40, 90))] + [(8, None), (9, " ")]
    body = [prose(rng, 50) for _ in range(6)]
    changed = items[2][1].split()
    changed[-1] = "changed"
    rows = [(i, f"{body[i]} {capitals(items[i][1])} {body[i]}") for i in range(1, 5)]
    rows += [(10, " ".join(changed)), (11, body[5]), (12, None), (13, ""), (14, items[0][1])]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("item_id", F.lit("x"))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words) for r in decontamination.find_items(df, benchmark).collect()}
    lengths = {i: len((t or "").split()) for i, t in items}
    assert found == {(1, 1): (50, 12), (2, 2): (50, 40), (3, 3): (50, 40), (4, 4): (50, 90), (10, 2): (0, 40),
                     (14, 0): (0, lengths[0])}
    assert sorted(r.doc_id for r in decontamination.without_items(df, benchmark).collect()) == [11, 12, 13]
    assert decontamination.find_items(empty, benchmark).count() == 0
    assert decontamination.find_items(df, benchmark.limit(0)).count() == 0


def test_repeated_and_short_benchmark_items_are_found(spark):
    rng = random.Random(9)
    words = [f"{w}{i}" for i, w in enumerate(prose(rng, 39).split())]
    item = " ".join(words)
    other_ends = [(i, " ".join([*words[:-1], f"end{i}"])) for i in range(10, 14)]
    leak = f"{prose(rng, 20)} {' '.join([*words[:19], 'changed', *words[20:]])} {prose(rng, 20)}"
    benchmark = spark.createDataFrame([(1, item), (2, item), (3, item), *other_ends, (20, "Seven grey swans"), (21, "zebra")],
                                      "item_id bigint, text string")
    rows = [(1, leak), (2, f"{prose(rng, 20)} seven grey SWANS {prose(rng, 20)} zebra"), (3, "seven grey"), (4, None),
            (5, "seven grey swans")]
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
    by_doc = {(r.doc_id, r.item_id): (r.first_word, r.n_words) for r in found}
    assert {k: v for k, v in by_doc.items() if k[1] < 10 or k[1] >= 20} == {
        (1, 1): (20, 39), (1, 2): (20, 39), (1, 3): (20, 39), (2, 20): (20, 3), (2, 21): (43, 1), (5, 20): (0, 3)}


def test_few_texts_are_moved_to_their_windows(spark, monkeypatch):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text")).union(
        spark.createDataFrame([(5, "again"), (5, None), (None, "no id")], "doc_id bigint, text string"))
    found = spark.createDataFrame([(5,), (77,), (None,), (30_000,)], "doc_id bigint")
    kept = decontamination._with_ids_like(docs, found)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert kept.columns == docs.columns
    rows = [tuple(r) for r in kept.collect()]
    assert {(5, "text"), (5, "again"), (5, None), (77, "text")} <= set(rows) and len(rows) < 40
    monkeypatch.setattr(decontamination, "_ID_HASHES", 8)  # ids by the thousand share a hash: nothing gets lost
    assert {r.doc_id for r in decontamination._with_ids_like(docs, found).collect()} > {5, 77}


def test_texts_with_one_id_are_searched_as_one_document(spark):
    rng = random.Random(21)
    item, start, end = prose(rng, 40), prose(rng, 10), prose(rng, 30)
    most, some = " ".join(item.split()[4:]), " ".join(item.split()[:12])
    rows = [(1, f"{end} {most} {end}"), (1, f"{start} {some} {end}"), (1, None), (1, end), (2, f"{start} {item}"), (2, f"{start} {item}"), (3, f"{end} {item}"), (3, f"{start} {item}"), (None, item), (4, start)]
    benchmark = spark.createDataFrame([(7, item), (7, item), (None, end), (8, None)], "item_id bigint, text string")
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.n_words, round(r.similarity, 4)) for r in found) == [
        (1, 7, 26, 40, 0.8), (2, 7, 10, 40, 1.0), (3, 7, 10, 40, 1.0)]


def test_fingerprints_estimate_and_merge(spark, docs, texts):
    sketch = fingerprints.fingerprint(F.col("text"))
    rows = docs.where("doc_id < 60 OR doc_id = 65").select("doc_id", sketch.alias("a"))
    pairs = rows.crossJoin(rows.where("doc_id IN (5, 45, 65)").select(F.col("doc_id").alias("other"), F.col("a").alias("b")))
    for r in pairs.select("doc_id", "other", fingerprints.resemblance(F.col("a"), F.col("b")).alias("near"),
                          fingerprints.containment(F.col("a"), F.col("b")).alias("part"),
                          fingerprints.distinct_shingles(F.col("a")).alias("n")).collect():
        a, b = shingles_of(texts[r.doc_id]), shingles_of(texts[r.other])
        assert r.near == pytest.approx(len(a & b) / max(len(a | b), 1) if a or b else 1, abs=0.15)
        assert r.part == pytest.approx(len(a & b) / len(a) if a else 1, abs=0.2)
        assert r.n == pytest.approx(len(a), rel=0.3)
    half = spark.createDataFrame([("k", "a b c d e f g"), ("k", "b c d e f g h"), ("e", None)], "key string, text string")
    merged = fingerprints.merge_fingerprints(half.select("key", sketch.alias("fingerprint")), ["key"]).collect()
    whole = half.limit(1).select(fingerprints.fingerprint(F.lit("a b c d e f g h"))).first()[0]
    assert {r.key: r.fingerprint for r in merged} == {"k": whole, "e": []}


def test_shards_are_balanced_and_keep_equal_texts_together(docs, texts, empty):
    rows = sharding.shard_documents(docs.where("doc_id <> 70"), shards=4).collect()
    expected = {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items() if i != 70}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == expected
    shard_of = {}
    for r in rows:
        assert shard_of.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
    loads = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(loads) - min(loads) <= 0.1 * sum(loads)
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.shard_documents(empty).count() == 0


def test_packed_sequences_hold_every_token_once(docs, texts, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, group_bytes=20_000).collect()
    joined, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = joined.setdefault(r.doc_id, [])
        assert r.start == len(ids)
        ids += np.frombuffer(r.ids, "<u4").tolist()
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert joined == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0
    assert packing.pack_documents(empty).count() == 0


def test_spelled_out_special_token_is_one_token(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "a  <|endoftext|>\n\n b<|endoftext|", "x<|ENDOFTEXT|>"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    ids = {i: [] for i in range(len(texts))}
    for r in sorted(packing.pack_documents(df).collect(), key=lambda r: (r.doc_id, r.start)):
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert ids[0] == [64, 220, 50256, 275, 1]


def test_first_fit_decreasing_uses_the_first_sequence_with_room():
    rng = random.Random(2)
    pieces = [(i, 0, rng.randint(1, 100)) for i in range(300)]
    plain = []
    for piece in sorted(pieces, key=lambda p: (-p[2], p[0])):
        fit = next((s for s in plain if sum(p[2] for p in s) + piece[2] <= 100), None)
        if fit is None:
            plain.append(fit := [])
        fit.append(piece)
    assert packing.first_fit_decreasing(pieces, 100) == plain


def test_quality_model_learns_from_positives_and_unlabelled_text(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        good = rng.random() < 0.7
        text = prose(rng, rng.randint(5, 80)).capitalize() + "."
        rows.append((i, text if good else "!! ".join(text.upper().split())))
        labels.append((i, int(good), 0))
    rows += [(1000, None), (1001, ""), (1001, "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("score", F.lit("x"))
    known = spark.createDataFrame([*labels[:300], (None, 1, 0), (5000, None, 0)], "doc_id bigint, quality int, toxic int")
    model = quality.fit_quality_model(df, known)
    scored = quality.score_documents(df, model).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id < 1000 and r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scored)
    assert sum(r.predicted == labels[r.doc_id][1] for r in held) >= 0.95 * len(held)
    assert {r.score for r in quality.score_documents(df, quality.fit_quality_model(df.limit(0), known.limit(0))).collect()} == {0.5}


def test_main_text_leaves_page_furniture_out(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
      <header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- note <p>x</p> -->
      <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>First <b>pa</b>ragraph&nbsp;here.
      <p>Yes.<br>No.</p><form><input name=q><p>Search</p></form><div class="ad">Buy now</div></article>
      <section id="comments"><p>A reader's long comment on what the article says about all of this.</p></section>
      <aside>More</aside><footer>&copy; us</footer></body></html>"""
    rows = [(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<nav>only</nav>"), (5, "x", "<article><p>cut off &amp")]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    first = "Head & line First paragraph here. Yes. No."
    assert [tuple(r) for r in found] == [(1, "u", first, len(first)), (2, None, "", 0), (3, "v", "", 0), (4, "w", "", 0),
                                         (5, "x", "cut off &", 9)]


def test_main_text_of_pages_without_telling_markup():
    rng = random.Random(12)
    tree = html_text.train_block_tree()

    def page(blocks):
        """A made-up page of plain ``div`` blocks of so many words, of which the first are linked."""
        texts = [(prose(rng, linked), prose(rng, words - linked), main) for words, linked, main in blocks]
        return ("".join(f"<div class=x{i}><a href=/>{a}</a> {b}</div>" for i, (a, b, _) in enumerate(texts)),
                " ".join(f"{a} {b}".strip() for a, b, main in texts if main))

    for blocks in (
        # links, a notice, headline and text with a much linked paragraph, an advert among links
        [(1, 1, 0), (2, 2, 0), (9, 0, 0), (1, 1, 0), (7, 0, 1), (61, 0, 1), (40, 14, 1), (55, 3, 1), (2, 2, 0), (8, 0, 0), (3, 3, 0)],
        [(2, 2, 0), (1, 1, 0), (12, 0, 0), (1, 1, 0), (8, 0, 1), (90, 0, 1), (3, 0, 1), (50, 20, 1), (70, 0, 1), (5, 0, 0), (2, 2, 0)],
        [(5, 0, 1)],
    ):
        html, expected = page(blocks)
        assert html_text.main_text(html, tree) == expected


@pytest.mark.parametrize("hidden", [
    "<datalist><option value=a><option value=b></datalist>", '<svg class="x"/>', "<svg><path d='M0'>", "<svg><title>x</title></svg>",
    "<select><option>x<option>y</select>", "<select><optgroup><option>x<optgroup><option>y</select>", "<select><option>x<input>",
    "<div><button>x</div>", "<object><p>x</p></object>", "<div><video>x</div>", "<template><p>x</p></template>",
    "<textarea><p>x</textarea>", "<script>'<p>x</p>'</script>"])
def test_hidden_tags_hide_only_their_content(hidden):
    page = f"<article><p>First.</p></article>{hidden}<div><article><p>Then <button>x</button>more.</p></article></div><select></select>"
    assert html_text.main_text(page, html_text.train_block_tree()) == "First. Then more."


def test_urls_follow_the_longest_rule_or_their_words(spark):
    rules = [("allow", "org/"), ("block", "a.org/x/"), ("block", "com/de/")]
    urls = {"http://b.org/x/1": ("b.org", "/x/1", "org/", "allow"), "HTTP://W.A.org/x/1?q": ("w.a.org", "/x/1", "a.org/x/", "block"),
            "http://xa.org/x/": ("xa.org", "/x/", "org/", "allow"), "http://b.org": ("b.org", "", None, "allow"),
            "http://cheappills.net/": ("cheappills.net", "/", None, "block"), "s://v.com/de/#a": ("v.com", "/de/", "com/de/", "block"),
            "https://dailynews.net/world": ("dailynews.net", "/world", None, "allow"), "no url": ("", "", None, "allow"),
            None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    found = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())
    assert url_filter.split_words("onlinecasino", url_filter.load_word_costs()) == ["online", "casino"]


def test_words_late_in_a_long_run_of_letters_count():
    model = url_filter.UrlWordModel(url_filter.load_word_costs())
    assert model.words("a.test", "/" + "river" * 60 + "casino")[-1] == "casino"


def test_license_notices_are_found_with_their_span(spark, empty):
    rng = random.Random(6)
    before = prose(rng, 30)
    mit = license_scan.TEMPLATES["MIT"][2]
    edited = mit.replace("free of charge", "at no charge").replace("merge, ", "")
    rows = [(1, f"{before}\nReleased under the MIT License.\n{before}"), (2, f"{before} {edited} {before}"), (3, before),
            (4, None), (5, "under the"), (6, "Licensed under CC BY-NC 4.0.")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("license", F.lit("x"))
    found = {r.doc_id: r for r in license_scan.scan_licenses(df).collect()}
    assert {i: r.license for i, r in found.items()} == {1: "MIT", 2: "MIT", 6: "CC-BY-NC-4.0"}
    assert rows[0][1][found[1].start:found[1].end] == "Released under the MIT License"
    assert found[1].coverage == 1 and 0.8 < found[2].coverage < 1
    assert rows[1][1][found[2].start:found[2].end] == edited[:-1]
    assert license_scan.scan_licenses(empty).count() == 0


def test_versions_and_full_texts_of_licenses_are_told_apart():
    index = license_scan.LicenseIndex()
    gnu = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
           "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    notices = {gnu.format("General", "2"): "GPL-2.0", gnu.format("General", "3"): "GPL-3.0", gnu.format("Lesser General", "2.1"): "LGPL-2.1",
               gnu.format("Affero General", "3"): "AGPL-3.0", gnu.format("General", "9"): None, "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
               "This is free and unencumbered software released into the public domain.": "Unlicense",
               "Released under the Foo License.": None}
    assert {t: next((n[0] for n in index.notices(t)), None) for t in notices} == notices
    for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "CC0-1.0"):
        text = license_scan.all_templates()[name][-1]
        (found, coverage, start, end), = index.notices(f"Some words before. {text} And after.")
        assert (found, coverage) == (name, 1) and end - start > 0.95 * len(text.strip())


def test_wrappers_that_look_like_furniture_keep_their_article():
    """Made-up pages whose article stands in elements named after menus, forms and the like."""
    tree = html_text.train_block_tree()
    article = [" ".join(["word"] * 40), " ".join(["more"] * 30)]
    inside = f"<nav><a href=1>One</a> <a href=2>Two</a></nav><p>{article[0]}<p>{article[1]}</p><div class=comments><p>{'reply ' * 90}</div>"
    wrappers = [('<form id="aspnetForm">', "</form>"), ('<div class="content has-sidebar">', "</div>"),
                ('<article class="post no-comments">', "</article>"), ('<a name="top"><div>', "</div>"),
                ('<div id="header-wrap"><form><div class="menu page">', "</div></form></div>"), ("<div>", "</div>"),
                ('<p><a href="/">never closed</p><div>', "</div>")]
    for before, after in wrappers:
        page = f"<ul class=menu><li><a href=x>Home</a></ul>{before}{inside}{after}<footer>Copyright</footer>"
        assert html_text.main_text(page, tree).removeprefix("never closed ") == " ".join(article), before
    alone = f"<div class=comments><p>{'reply ' * 90}</div><footer>Copyright</footer>"
    assert html_text.main_text(alone, tree) == ""


def test_main_text_of_odd_tables(spark):
    schema = "page_id bigint, url string, html string, text string, n_chars string"
    rows = [(1, "u", "<p>" + "long text " * 100_000, "t", "n"), (1, "u", "<p>same", "t", "n"), (1, "u", "<p>same", "t", "n")]
    pages = spark.createDataFrame(rows, schema)
    found = html_text.extract_main_text(pages).collect()
    assert sorted((r.n_chars, r.text[:4]) for r in found) == [(4, "same"), (4, "same"), (999_999, "long")]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_leaks_match_all_windows(spark):
    """Items with parts moved, dropped and changed, against every window of their length."""
    rng = random.Random(12)
    items = {i: [f"{w}{rng.randrange(30)}" for w in prose(rng, n).split()] for i, n in enumerate((24, 50, 80, 120))}
    texts = {}
    for i, words in items.items():
        n = len(words)
        third = n // 3
        edits = [words[n // 2:] + words[:n // 2], words[third:2 * third] + words[:third] + words[2 * third:], words[n // 4:],
                 words[:n // 2] + ["new"] * 3 + words[n // 2:], [*words[:n // 4], "x", *words[n // 4 + 1:3 * n // 4], "y", *words[3 * n // 4 + 1:]]]
        for k, edit in enumerate(edits):
            around = [prose(rng, rng.choice([0, 7, 30])).split() for _ in range(2)]
            texts[10 * i + k] = [*around[0], *edit, *around[1]]

    def sets(words):
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}

    expected = {}
    for doc, words in texts.items():
        for i, item in items.items():
            wanted = sets(item)
            windows = [sets(words[at:at + len(item)]) for at in range(max(len(words) - len(item), 0) + 1)]
            best = max(len(w & wanted) / len(w | wanted) for w in windows)
            if best >= 0.75:
                expected[doc, i] = best
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_items(df, benchmark).collect()}
    assert found == pytest.approx(expected) and len(expected) > 8


def test_columns_named_like_the_operators_own(spark):
    rng = random.Random(13)
    shared, other = prose(rng, 40), prose(rng, 40)
    rows = [(1, shared, 7, "k", 1, "s"), (1, other, 8, "k", 2, "s"), (2, f"{shared} new", 9, "k", 3, "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _row bigint, kept string, n_removed int, _starts string")
    cut = repeats.cut_texts(docs)
    assert cut.columns == docs.columns
    assert {tuple(r)[2:] for r in cut.collect()} == {r[2:] for r in rows} and {r.text for r in cut.collect()} == {shared, other, " new"}
    assert {r._row for r in near_duplicates.drop_near_duplicates(docs).collect()} == {7, 8}
    benchmark = spark.createDataFrame([(1, other)], "item_id bigint, text string")
    assert {r._row for r in decontamination.without_items(docs, benchmark).collect()} == {7, 9}


def test_prior_comes_from_positives_and_unlabelled_text(spark):
    rng = random.Random(14)
    rows, good = [], []
    for i in range(4000):
        text = prose(rng, rng.randint(20, 80)).capitalize() + "."
        if rng.random() < 0.6:
            good.append(i)
        else:
            text = "!! ".join(text.upper().split())
        rows.append((i, text))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1) for i in good[:900]], "doc_id bigint, quality int")  # not one bad example
    model = quality.fit_quality_model(docs, labels)
    assert model.prior == pytest.approx(0.6, abs=0.08)
    kept = {r.doc_id for r in quality.keep_good(docs, model).collect()}
    assert len(kept ^ set(good)) < 80


def test_many_empty_texts_are_packed_in_many_groups(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 2 = 0, '', NULL) AS text")
    rows = packing.pack_documents(docs, group_bytes=50_000).collect()
    assert len(rows) == 3000 and len({r.sequence_id >> 32 for r in rows}) == 13


def test_url_words_tell_labelled_urls_apart(spark):
    """Each fifth of the labelled URLs is judged by a model trained on the others."""
    labelled = {label: urls.split() for label, urls in url_filter.LABELLED_URLS.items()}
    right = total = 0
    for part in range(5):
        training = {label: " ".join(u for i, u in enumerate(urls) if i % 5 != part) for label, urls in labelled.items()}
        test = [(label, u) for label, urls in labelled.items() for i, u in enumerate(urls) if i % 5 == part]
        pages = spark.createDataFrame([(i, f"https://{u}") for i, (_, u) in enumerate(test)], "page_id int, url string")
        verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], labelled=training).collect()}
        right += sum(verdicts[i] == label for i, (label, _) in enumerate(test))
        total += len(test)
    assert right >= 0.9 * total
    assert url_filter.judge_urls(pages.limit(0), []).count() == 0
