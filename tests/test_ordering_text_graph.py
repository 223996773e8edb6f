"""Ordering, text analyses, approximations and graph jobs against brute force."""

import itertools
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from peerlake.operators import graph
from peerlake.operators import text_analysis as txt
from peerlake.operators.text_analysis import word_tokens_py
from peerlake.plans import jobs
from peerlake.session import Workspace
from peerlake.sources.schemas import SOURCE_DDL
from peerlake.sources.tables import SourceTables
from tests.helpers import duck_rows


def test_unicode_order_ignores_case_and_accents(spark, sf001):
    rows = jobs.extract_unicode_order_job(spark, sf001).orderBy("row_pos").collect()
    assert [r.row_pos for r in rows] == list(range(len(rows)))

    def key(name):
        # NULL, then white space, punctuation and letters; case, accents and strokes do not count.
        base = "".join(c for c in unicodedata.normalize("NFD", name or "") if not unicodedata.combining(c))
        return name is not None, [(c.isalpha(), " -,.'".find(c), c) for c in base.casefold().replace("ø", "o").replace("ł", "l")]

    keys = [(r.PromptID, key(r.Author), key(r.Reviewer)) for r in rows]
    assert keys == sorted(keys)
    assert len({r.Author for r in rows if r.Author and "," in r.Author}) > 100


def plain_terms(text):
    """Runs of letters and decimal digits, told by their Unicode categories."""
    folded = unicodedata.normalize("NFC", text or "").casefold()
    runs = itertools.groupby(folded, lambda c: unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")
    return ["".join(run) for is_term, run in runs if is_term]


def test_top_terms_match_brute_force(spark, sf001):
    got = {(r.CriterionID, r.rank): (r.term, r.occurrences, r.comments)
           for r in jobs.top_terms_per_criterion_job(spark, sf001).collect()}
    _, rows = duck_rows(sf001, "SELECT DISTINCT c.id, c.criterion_id, c.comment FROM peer_review_comments c "
                               "WHERE c.criterion_id IN (SELECT id FROM criteria)")
    occ, docs = defaultdict(Counter), defaultdict(Counter)
    for cid, crit, text in rows:
        terms = plain_terms(text)
        occ[crit].update(terms)
        docs[crit].update(set(terms))
    expected = {}
    for crit, counter in occ.items():
        top = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for rank, (term, n) in enumerate(top, 1):
            expected[(crit, rank)] = (term, n, docs[crit][term])
    assert got == expected


def test_normalised_text_is_idempotent(spark, sf0001):
    from peerlake.functions.text import normalize_text_py
    rows = jobs.comment_text_normalized_job(spark, sf0001).collect()
    for r in rows:
        assert normalize_text_py(r.text_norm) == r.text_norm
        assert r.char_count == (len(r.text_norm) if r.text_norm else 0)
    assert normalize_text_py("Café  \t x") == normalize_text_py("Café x")


def test_approximations_are_within_tolerance(spark, sf001):
    exact = {r.CourseID: r for r in jobs.active_students_per_course_job(spark, sf001).collect()}
    approx = {r.CourseID: r for r in jobs.approx_distinct_reviewers_job(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        assert abs(approx[c].reviewers - e.reviewers) <= 0.05 * e.reviewers
        assert abs(approx[c].authors - e.authors) <= 0.05 * e.authors
    _, rows = duck_rows(sf001, "SELECT DISTINCT CourseID, CommentID, length(Comment) FROM ("
                        + jobs.REVIEW_EXTRACT_SQL + ") WHERE Comment IS NOT NULL")
    values = defaultdict(list)
    for course, _, n in rows:
        values[course].append(n)
    for r in jobs.approx_comment_length_quantiles_job(spark, sf001).collect():
        vals = sorted(values[r.CourseID])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def _review_edges(sf):
    _, edges = duck_rows(sf, "SELECT r.student_id, s.author_id FROM peer_reviews r JOIN canvas_submissions s "
                             "ON r.submission_id = s.id WHERE s.author_id IS NOT NULL "
                             "AND s.author_id <> r.student_id")
    return edges


def test_components_match_union_find(spark, sf001):
    edges = _review_edges(sf001)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in list(parent)}
    size = Counter(comp.values())
    got = {r.StudentID: (r.component_id, r.component_size)
           for r in jobs.review_network_components_job(spark, sf001).collect()}
    assert got == {v: (c, size[c]) for v, c in comp.items()}


def test_pagerank_matches_power_iteration(spark, sf0001):
    edges = _review_edges(sf0001)
    nodes = sorted({x for e in edges for x in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in edges:
        w[idx[a], idx[b]] += 1
    out = w.sum(1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * ((s[out > 0] / out[out > 0]) @ w[out > 0] + s[out == 0].sum() / n)
        if np.abs(nxt - s).sum() < 1e-15:
            s = nxt
            break
        s = nxt
    got = {r.StudentID: r.score for r in jobs.reviewer_rank_job(spark, sf0001).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - s[idx[v]]) for v in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_near_duplicates_match_exhaustive_comparison(spark, sf001):
    _, rows = duck_rows(sf001, "SELECT DISTINCT c.id, r.student_id, s.assignment_id, c.comment "
                               "FROM peer_review_comments c JOIN peer_reviews r ON c.peer_review_id = r.id "
                               "JOIN canvas_submissions s ON r.submission_id = s.id")
    by_prompt = defaultdict(list)
    for cid, student, prompt, text in rows:
        words = word_tokens_py(text)
        if len(words) >= 3:
            by_prompt[prompt].append((cid, student, {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}))
    truth = {}
    for docs in by_prompt.values():
        for (i, si, x), (j, sj, y) in itertools.combinations(docs, 2):
            if si != sj:
                truth[(min(i, j), max(i, j))] = len(x & y) / len(x | y)
    got = {(r.comment_low, r.comment_high): r.similarity
           for r in jobs.near_duplicate_comments_job(spark, sf001).collect()}
    wanted = [k for k, v in truth.items() if v >= 0.8]
    assert sum(k in got for k in wanted) >= 0.95 * len(wanted)
    assert all(truth.get(k, 0) >= 0.7 for k in got)
    assert all(abs(v - truth[k]) < 1e-9 for k, v in got.items())


def test_classifier_held_out_accuracy(spark, sf001):
    from peerlake.operators import coding
    predictions = jobs.comment_code_classifier_job(spark, sf001)
    accuracy = coding.held_out_accuracy(predictions, jobs.given_codes(spark, sf001)).first()
    assert accuracy.held_out > 0 and accuracy.accuracy >= 0.8
    assert predictions.count() == predictions.select("CommentID").distinct().count()
    assert {r.code for r in predictions.select("code").distinct().collect()} <= set(coding.CODES)


@pytest.fixture()
def stored(monkeypatch):
    """The plans and rows of the tables that a job stores: name -> (plan, number of rows)."""
    found, store = {}, Workspace.store

    def keep(self, df, name):
        table = store(self, df, name)
        found[name] = (df._jdf.queryExecution().executedPlan().toString(), table.count())
        return table

    monkeypatch.setattr(Workspace, "store", keep)
    return found


def test_copies_are_compared_once(spark, stored):
    # Made-up comments: 30 reviewers send in the same text, and one a slightly longer one.
    text = " ".join(f"word{i}" for i in range(40))
    rows = {"canvas_submissions": [{"id": 1, "assignment_id": 7}],
            "peer_reviews": [{"id": i, "student_id": i, "submission_id": 1} for i in range(31)],
            "peer_review_comments": [{"id": i, "peer_review_id": i, "comment": text + " end" * (i == 30)} for i in range(31)]}
    tables = SourceTables.from_frames({name: spark.createDataFrame(rows.get(name, []), SOURCE_DDL[name])
                                       for name in SourceTables.NAMES.values()})
    pairs = {(r.comment_low, r.comment_high): r.similarity for r in txt.near_duplicate_comments(tables).collect()}
    assert pairs == {(a, b): 1.0 if b < 30 else pytest.approx(38 / 39) for a in range(31) for b in range(a + 1, 31)}
    assert stored["classes"][1] == 2 and stored["shared"][1] <= 32


def test_pagerank_sends_no_scores_through_the_driver(spark, stored):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    assert graph.pagerank(edges, tol=0.1).count() == 4
    assert "scores-0" in stored and not any("Broadcast" in plan for plan, _ in stored.values())


def test_top_terms_hold_no_comment_ids(spark, sf0001):
    plan = jobs.top_terms_per_criterion_job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "distinct" not in plan
