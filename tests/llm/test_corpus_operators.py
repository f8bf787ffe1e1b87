"""The corpus operators against brute force, exact round trips and held-out cases, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventfeed.llm import chat, contamination, embedding_links, language_model, near_duplicates, passages, pieces, quality, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANDOM = random.Random(4)
VOCABULARY = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 8))) for _ in range(400)]


def _prose(n: int) -> str:
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents with copies, near copies, a shared passage, spam and odd texts."""
    shared, base = _prose(60), _prose(300)
    rows = {i: _prose(RANDOM.randint(1, 400)) for i in range(20)}
    rows |= {20 + i: f"{_prose(30)}\n{shared}\t{_prose(10)}" for i in range(4)}
    for i in range(6):
        words = base.split()
        words[40 * i + 5] = "edited"
        rows[30 + i] = " ".join(words)
    return rows | {40: base, 41: base.upper(), 42: None, 43: "", 44: " \n", 45: "again " * 70, 46: "again " * 50, 47: "one two"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", "made up") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, item string").repartition(3)


def test_later_windows_are_removed(docs, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        want[i] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)
    assert sum(w[1] for w in want.values()) > 500
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.remove_repeats(docs).collect()} == want
    spaced = {r.doc_id: r.kept for r in passages.remove_repeats(docs, keep_spacing=True).collect()}
    assert spaced[20] == texts[20] and {i: " ".join(WORD.findall(t)) for i, t in spaced.items()} == {i: w[2] for i, w in want.items()}


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = {i: group[a] if g == group[b] else g for i, g in group.items()}
    want = {i: (len(sets[i]), min(k for k in group if group[k] == group[i])) for i in sets}
    got = near_duplicates.group_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and want[41][1] == 30


def test_vector_links_match_all_pairs(spark):
    random_ = np.random.default_rng(1)
    centre = random_.standard_normal(16)
    rows = [(i, (centre + 0.04 * random_.standard_normal(16)).tolist(), i % 2) for i in range(60)]
    rows += [(100 + i, random_.standard_normal(16).tolist(), 0) for i in range(60)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 0), (202, [0.0] * 16, 0), (203, None, 0), (204, rows[0][1], None),
             (205, [float("nan")] * 16, 0), (206, [None] * 16, 0), (207, [], 0), (208, [1.0], 0)]
    got = {r.vec_id: r for r in embedding_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [r for r in rows if r[2] is not None and r[1] and len(r[1]) == 16 and np.isfinite(np.array(r[1], float)).all() and any(r[1])]
    for i, vector, label in usable:
        near = [j for j, other, same in usable if j != i and same == label
                and np.dot(vector, other) / np.linalg.norm(vector) / np.linalg.norm(other) >= 0.98]
        assert got[i].n_links == len(near)
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in range(202, 209))
    assert got[200].component_id == 0


def test_pieces_equal_the_library(spark):
    model = pieces.model_bytes()
    encoder = pieces.PieceEncoder(model)
    parts = ["a", "the", "ing", " ", "  ", "\n", "é", "▁", "漢", "\t", "<s>", "😀", "Wor", "ld.", "12", "\x00", "“"]
    odd = ["".join(RANDOM.choices(parts, k=RANDOM.randint(0, 15))) for _ in range(2_000)]
    assert [encoder.encode(t) for t in odd] == [encoder.library.encode(t) for t in odd]
    table = spark.createDataFrame([(1, None), (2, ""), (3, "Hello  there\n"), (3, "Hello  there\n")], "doc_id long, text string")
    got = sorted((r.doc_id, r.ids, r.decoded) for r in pieces.encode_documents(table, model).collect())
    ids = encoder.library.encode("Hello  there\n")
    assert got == [(1, [], ""), (2, [], ""), (3, ids, "Hello  there\n"), (3, ids, "Hello  there\n")]


def test_edited_passages_are_found(spark):
    items = [(i, _prose(40)) for i in range(5)] + [(9, "too short"), (10, None)]
    edited = list(items[1][1])
    for at in range(10, len(edited), 25):
        edited[at] = "z"
    rows = [(1, f"{_prose(50)} {items[0][1]} {_prose(9)}"), (2, _prose(80) + "\n" + "".join(edited).upper()), (3, _prose(500)), (4, None), (5, "")]
    known = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert set(got) == {(1, 0), (2, 1)}
    assert rows[0][1][got[1, 0].start : got[1, 0].end] == items[0][1] and got[1, 0].edits == 0 < got[2, 1].edits


def test_short_passages_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who is it?"), (2, "東京はどこ"), (3, "?!"), (4, "7")], "item_id long, text string")
    texts = ["So: who is  IT, then", "who is item", "日本の東京はどこですか", "17 and 7", "whom", None]
    got = contamination.find_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), items).collect()
    assert {tuple(r) for r in got} == {(0, 1, 4, 14, 0, 7), (2, 2, 3, 8, 0, 5), (3, 4, 7, 8, 0, 1)}


def test_rules_are_exact(spark):
    urls = ["http://A.example.net/en/x", "http://example.net/de", "https://example.com/de/?q#f", "http://example.com/fr/", "x://b.org/fr/a",
            "http://notexample.com/de/", "net/", None, "", "http://net", "http://sub.NET/"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.host, r.rule, r.verdict) for r in url_filter.judge_urls(table).orderBy("page_id").collect()]
    assert got == [("a.example.net", "example.net/en/", "allow"), ("example.net", "net/", "block"), ("example.com", "example.com/de/", "block"),
                   ("example.com", None, "allow"), ("b.org", "org/fr/", "allow"), ("notexample.com", None, "allow"), ("", None, "allow"),
                   ("", None, "allow"), ("", None, "allow"), ("net", None, "allow"), ("sub.net", "net/", "block")]


def test_conversations_can_be_read_back(spark):
    # Made-up turns that imitate the template's marks.
    rows = [(1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant"), (1, 1, "assistant", "<\\|x <| é"), (2, 0, None, None), (None, 3, "assistant", "a"),
            (1, 2, "assistant", "|end<"), (1, 2, "assistant", "|end<")]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    said = [rows[0], rows[1], rows[4], rows[5]]
    assert got[1].n_turns == 4 and got[1].turns_sha256 == digest("".join(f"{r[2]}\n{r[3]}\n" for r in said))
    assert got[1].loss_sha256 == digest("".join(r[3] for r in said[1:])) and got[1].loss_chars == sum(len(r[3]) for r in said[1:])
    assert got[2].turns_sha256 == digest("\n\n") and got[None].loss_chars == 1


def test_best_branch_is_chosen(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 2.0), (1, 4, 3, "user", "thanks", None),
            (1, 8, 9, "user", "circle", 9.0), (1, 9, 8, "user", "circle", 9.0)]
    tree = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    assert {tuple(r.path) for r in chat.reply_paths(tree).collect()} == {(1, 2), (1, 3, 4)}
    best = chat.format_conversations(tree).select(chat.read_turns(F.col("formatted")).alias("t")).first()
    assert [t.text for t in best.t] == ["q", "good", "thanks"]


def test_long_conversations_are_read_back(spark):
    # Made-up turns; the longest conversation has 2,000.
    turns = {i: [("assistant" if t % 2 else "user", f"{i} says {t}") for t in range(n)] for i, n in enumerate((1, 2, 3, 4, 7, 8, 9, 2_000))}
    rows = [(i, t, *turn) for i, said in turns.items() for t, turn in enumerate(said)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(chat.linear_trees(table)).select("tree_id", chat.read_turns(F.col("formatted")).alias("t")).collect():
        assert [tuple(t) for t in r.t] == turns.pop(r.tree_id)
    assert not turns and chat.conversation_digests(table.limit(0)).collect() == []


def test_all_paths_of_random_trees(spark):
    parents = {(t, m): RANDOM.choice([None, -1, *range(m)]) for t in range(5) for m in range(1, 60)} | {(t, 0): None for t in range(5)}
    table = spark.createDataFrame([(t, m, p, float(m)) for (t, m), p in parents.items()], "tree_id long, message_id long, parent_id long, score double")
    want = set()
    for t, m in parents:
        if (t, m) not in {(tree, p) for (tree, _), p in parents.items()}:
            path = [m]
            while (t, parents[t, path[0]]) in parents:
                path.insert(0, parents[t, path[0]])
            want.add((t, *path))
    got = chat.reply_paths(table).collect()
    assert {(r.tree_id, *r.path) for r in got} == want and all(r.score == sum(r.path) for r in got) and len(got) == len(want)


def test_tree_beats_single_words_on_held_out_text(spark):
    # Made-up text in which every word decides the next one.
    line = [" ".join(VOCABULARY[(start + 7 * k) % 300] for k in range(200)) for start in range(60)]
    table = spark.createDataFrame([*enumerate(line), (998, None), (1000, "unseen words only")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_documents(table, "doc_id % 5 = 0").collect()}
    assert all(got[i].score > got[i].base_score for i in range(0, 60, 5)) and got[998].n_tokens == 1
    empty = language_model.score_documents(table.limit(0)).collect()
    assert empty == [] and got[1000].n_known == 1


def _tree_scores(training: list[list[str]], texts: dict[int, list[str]]) -> dict[int, float]:
    """The log10 chances of texts under the tree, worked out one context at a time."""
    counts = Counter(tuple(t[i : i + k]) for t in training for k in range(1, 5) for i in range(len(t) - k + 1))
    after = defaultdict(dict)
    for gram, n in counts.items():
        after[gram[:-1]][gram[-1]] = n
    total, once, twice = sum(after[()].values()), *(sum(n == k for n in after[()].values()) for k in (1, 2))
    discount = max(0.1, once / max(1, once + 2 * twice))

    @cache
    def left(context: tuple) -> float | None:
        """What a context leaves to the next shorter one; None if the tree doesn't hold it."""
        words, all_ = {w: n for w, n in after.get(context, {}).items() if n >= 2}, sum(after.get(context, {}).values())
        if not words or len(context) > 1 and left(context[1:]) is None:
            return None
        below, rest = {w: chance(context[1:], w) for w in words}, max(all_ - sum(words.values()), 0.5)
        gain = sum(n * np.log(n / all_ / below[w]) for w, n in words.items()) + rest * np.log(rest / all_ / max(1 - sum(below.values()), 1e-9))
        return 1 - sum(n - 0.75 for n in words.values()) / all_ if gain > 0.5 * len(words) * np.log(total) else None

    @cache
    def chance(context: tuple, word: str) -> float:
        if not context:
            n = after[()].get(word, 0)
            return (max(n - discount, 0.01) if n else discount * len(after[()])) / total
        if left(context) is None:
            return chance(context[1:], word)
        n = after[context].get(word, 0)
        return (n - 0.75 if n >= 2 else 0) / sum(after[context].values()) + left(context) * chance(context[1:], word)

    return {k: sum(np.log10(chance(tuple(t[max(0, i - 3) : i]), w)) for i, w in enumerate(t)) for k, t in texts.items()}


@pytest.mark.parametrize("seed", range(5))
def test_rare_words_are_contexts(spark, seed):
    # Made-up text of phrases whose words are all far below a thousandth of it.
    random_ = random.Random(seed)
    phrases = [" ".join(f"{part}{i}" for part in "abcd") for i in range(600)]
    dealt = random_.sample(phrases * 5, 3_000)
    rows = {i: " ".join([*dealt[i::100], *random_.choices(VOCABULARY, k=20)]) for i in range(100)} | {105: phrases[1], 110: "a1 b2 c3 d4", 115: "new a1 b1"}
    got = {r.doc_id: r.score for r in language_model.score_documents(spark.createDataFrame([*rows.items()], "doc_id long, text string"), "doc_id % 5 = 0").collect()}
    words = {i: [*t.split(), "</s>"] for i, t in rows.items()}
    assert got == pytest.approx(_tree_scores([t for i, t in words.items() if i % 5], words))
    assert got[105] > got[110] + 3


def test_branches_of_frequent_words_are_spread_over_groups(spark):
    # Made-up text with a few very frequent words, split into groups far smaller than their branches.
    random_ = random.Random(7)
    frequent = [f"{a} {b}" for a in "xyz" for b in "uvw"]
    rows = {i: " ".join(random_.choices(frequent[:3] + [frequent[i % 9]] * 3 + VOCABULARY[:9], k=60)) for i in range(80)}
    table = spark.createDataFrame([*rows.items()], "doc_id long, text string").repartition(3)
    words = {i: [*t.split(), "</s>"] for i, t in rows.items()}
    got = {r.doc_id: r.score for r in language_model.score_documents(table, "doc_id % 5 = 0", group_tokens=300).collect()}
    assert got == pytest.approx(_tree_scores([t for i, t in words.items() if i % 5], words))


def test_phrases_are_learned_in_large_corpora(spark):
    # Made-up text: a phrase that occurs three times among five million words.
    filler = spark.range(1_000, 2_250).select(F.col("id").alias("doc_id"), F.expr("repeat('filler ', 4000)").alias("text"))
    rows = [(i, "rare phrase here") for i in (1, 2, 3)] + [(0, "rare phrase here"), (-1, "here phrase rare")]
    table = spark.createDataFrame(rows, "doc_id long, text string").union(filler)
    got = {r.doc_id: r.score for r in language_model.score_documents(table, "doc_id <= 0").filter("doc_id <= 0").collect()}
    assert got[0] > got[-1] + 5


def test_labelled_models_tell_held_out_documents_apart(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    training = labels.filter("doc_id % 3 <> 0")
    held = {r.doc_id: r for r in labels.filter("doc_id % 3 = 0").collect()}
    severity = {r.doc_id: r for r in toxicity.score_severity(docs, toxicity.fit_severity(docs, training)).collect()}
    assert np.mean([severity[i].toxic == bool(r.toxic) for i, r in held.items()]) > 0.95
    judged = {r.doc_id: r.kept for r in quality.judge_quality(docs, training).collect()}
    assert np.mean([judged[i] for i, r in held.items() if r.quality]) > 0.97
    assert np.mean([not judged[i] for i, r in held.items() if not r.quality]) > 0.5


def test_rare_languages_are_judged(spark):
    # Made-up documents: very many in one language, six in another, and one of junk.
    common = spark.range(100, 60_100).selectExpr("id AS doc_id", "'aa' AS lang", "concat('common text ', id % 50) AS text")
    rare = spark.createDataFrame([(i, "bb", _prose(300)) for i in range(7)] + [(7, "bb", "".join(RANDOM.choices("qwxyz#%&", k=900)))], "doc_id long, lang string, text string")
    docs = common.union(rare)
    labels = docs.filter("doc_id < 6 OR doc_id >= 100").selectExpr("doc_id", "1 AS quality")
    got = {r.doc_id: r for r in quality.judge_quality(docs, labels).filter("lang = 'bb'").collect()}
    assert all(r.threshold for r in got.values()) and got[6].kept and not got[7].kept


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert passages.remove_repeats(none).count() == near_duplicates.group_documents(none).count() == 0
