"""Word runs, source mixing and conversation repair against brute-force versions; all rows are made up here."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from fleetlake.llm import conversation_repair, mixing, runs

SPACES = " \t\n\x0b\x0c\r"


# ---------------------------------------------------------------- runs

def all_runs(words):
    """Every stretch and period tried."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_words(rng, letters, size):
    words = []
    while len(words) < size:
        unit = [rng.randrange(letters) for _ in range(rng.randint(1, 12))]
        words += unit * rng.choice([1, 1, 2, 4, 6]) + unit[:rng.randrange(len(unit))]
    return words


def test_runs_match_every_stretch():
    rng, found = random.Random(4), 0
    for size in list(range(0, 12)) + [rng.randint(12, 90) for _ in range(800)]:
        words = periodic_words(rng, rng.choice([1, 2, 3, 6]), size)
        expected = all_runs(words)
        assert runs.find_runs(np.array(words, dtype=np.int64)) == expected
        found += len(expected)
    assert found > 500


def test_collapsed_texts(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\x0b ", "one", "a " * 6, "a " * 5, "x" * 5000, "no split here " * 7, "a b\ta\nb a b\ra b end",
             " ".join(map(str, periodic_words(rng, 4, 30_000)))]
    texts += [" ".join(map(str, periodic_words(rng, 3, rng.randint(1, 200)))) for _ in range(60)]
    rows = [(i, t, "r", "c") for i, t in enumerate(texts)] + [(None, texts[4], "r", "c"), (4, texts[4], "r", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, collapsed string").repartition(3)
    found = defaultdict(list)
    for row in runs.collapse_runs(docs).collect():
        found[row.doc_id].append(([tuple(r) for r in row.runs], row.collapsed))
    assert len(found[4]) == 2 and found[4][0] == found[4][1] == found[None][0]
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        if len(words) > 10_000:
            # too long for brute force: the runs are checked one by one, and the words that they leave
            expected = found[i][0][0]
            for start, length, period in expected:
                assert words[start:start + length - period] == words[start + period:start + length]
                assert start == 0 or words[start - 1] != words[start - 1 + period]
            assert expected
        else:
            expected = all_runs(words)
        repeats = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert found[i][0] == (expected, b" ".join(w for k, w in enumerate(words) if k not in repeats).decode())


def test_run_digest(spark):
    docs = spark.createDataFrame([(1, "x a b a b a b a b y c c c c c c c c"), (2, "nothing here"), (3, None)], "doc_id bigint, text string")
    found = {row.doc_id: tuple(row)[1:] for row in runs.run_digest(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1] == (2, 1, 8, 2, 4000, sha("1,8,2\n10,8,1\n"), sha("x a b y c"))
    assert found[2] == (0, None, None, None, None, sha(""), sha("nothing here"))
    assert found[3] == (0, None, None, None, None, sha(""), sha(""))
    assert runs.run_digest(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- mixing

def shares(sizes):
    """Targets by the stated procedure, in plain Python."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    left, free, target = sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        above = [s for s in free if level * weight[s] > 3 * sizes[s]]
        if not above:
            return target | {s: level * weight[s] for s in free}
        for s in above:
            target[s] = 3 * sizes[s]
            left -= target[s]
            free.discard(s)
    return target


@pytest.fixture(scope="module")
def sources(spark):
    """One source with two thirds of the documents, one with a single long one, one without words, one without a name."""
    rng = random.Random(6)
    rows = [(i, " ".join("w" * rng.randint(1, 400)), rng.choice(["hot", "hot", "hot", "hot", "é", "b", None]), "t") for i in range(4000)]
    rows += [(5000, "word " * 9000, "long", "t"), (5001, "", "void", "t"), (5002, None, "void", "t"), (None, "no key", "b", "t"),
             (7, "again", "b", "t"), (7, "again", "b", "t"), (7, "again", "b", "t")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, target string").repartition(4)


def test_mix_meets_targets(sources):
    got = mixing.mix_documents(sources).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in got:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row.size
    targets = shares(sizes)
    assert len(got) == sources.count() and abs(sum(targets.values()) - sum(sizes.values())) < 1e-6
    for row in got:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1
        # whole copies, but for one document of each source; all others lie next to the source's share
        share = target / max(sizes[source], 1)
        odd = [r for r in got if r.source == source and r.size and r.taken not in (int(share) * r.size, (int(share) + 1) * r.size)]
        assert len(odd) <= 1
    again = mixing.mix_documents(sources.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_rounding_keeps_expectations(spark):
    """Over many sources alike, each place is taken about as often as its share says."""
    rows = [(100 * s + d, "w " * size, f"s{s:03}") for s in range(600) for d, size in enumerate([1, 2, 10, 30])]
    rows += [(10**6, "w " * 60_000, "zz")]
    got = mixing.mix_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    share = {r.source: r.target / r.source_size for r in got}
    for place in range(4):
        kept = [r for r in got if r.source != "zz" and r.doc_id % 100 == place]
        mean = sum(r.taken / r.size for r in kept) / len(kept)
        assert mean == pytest.approx(sum(share[r.source] for r in kept) / len(kept), abs=0.08)


def test_mix_of_nothing(sources):
    assert mixing.mix_documents(sources.limit(0)).count() == 0
    empty = mixing.mix_documents(sources.where("source = 'void'")).collect()
    assert [(r.size, r.target, r.taken) for r in empty] == [(0, 0.0, 0)] * 2


# ---------------------------------------------------------------- conversation repair

def cheapest(faults):
    """The best of all edit strings of a few turns, given as ``(role initial, fault)``."""
    best = None
    for inserts in itertools.product(range(3), repeat=len(faults) + 1):
        for edits in itertools.product("DKR", repeat=len(faults)):
            audit, cost, slots = "I" * inserts[0], 3 * sum(inserts), ["ua"] * inserts[0]
            for (role, fault), edit, more in zip(faults, edits, inserts[1:]):
                if edit != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"D": 4, "K": 0, "R": 3}[edit] + 3 * (edit != "D" and fault == "truncated")
                slots += [] if edit == "D" else [role if edit == "K" else "ua"]
                audit += edit + "I" * more
                slots += ["ua"] * more
            else:
                if any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in itertools.product(*slots)):
                    best = min(best or (cost, audit), (cost, audit))
    return best


def test_automaton_finds_the_cheapest_edits():
    kinds = [(role, fault) for role in "suax" for fault in (None, "truncated")] + [("u", "blank")]
    letters = [("-" if f == "blank" else r.upper() if f else r) for r, f in kinds]
    places = [case for n in range(3) for case in itertools.product(range(9), repeat=n)]
    places += random.Random(7).sample(list(itertools.product(range(9), repeat=3)), 120)
    cases = {"".join(letters[i] for i in case): [kinds[i] for i in case] for case in places}
    endings = sorted(case[::-1] for case in cases)
    for ending, plan in zip(endings, conversation_repair.cheapest_edits(endings)):
        assert plan == cheapest(cases[ending[::-1]]), ending


# Made-up turns with faults of every kind.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes!"),
    (2, 0, "user", "Hello?"), (2, 1, "user", "Hello?"), (2, 5, "assistant", "I was about to"),
    (3, 0, "assistant", None), (3, 1, None, "Who am I?"), (3, None, "user", "No number."),
    (None, 0, "user", "No conversation."), (4, 0, "user", ""), (4, 1, "user", " \t"),
]


def test_repaired_conversations(spark):
    rows = [(*t, "x", 1) for t in TURNS] + [(6, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "x", 1) for i in range(20_000)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string, cost int").repartition(5)
    listed = turns.select("conv_id").union(spark.createDataFrame([(5,)], "conv_id bigint"))
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(turns, listed).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hello?", "assistant:Yes!"))
    assert found[2] == (3, 0, 1, 1, 1, 7, "KDK", sha("user:Hello?", "assistant:I was about to"))
    assert found[3] == (0, 1, 0, 0, 1, 7, "KDR", sha("user:No number.", "assistant:Who am I?"))
    assert found[None] == (0, 0, 0, 0, 0, 3, "KI", sha("user:No conversation.", "assistant:"))
    assert found[4] == (0, 2, 0, 0, 1, 8, "DD", sha(""))
    assert found[5] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert found[6][:7] == (0, 0, 0, 0, 0, 0, "K" * 20_000)
    assert len(found) == 7
    assert conversation_repair.repair_report(turns.limit(0), listed.limit(0)).count() == 0
