"""Course comparisons against direct computations with numpy."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from enquete.functions import WIDE_NEGATIVE, WIDE_POSITIVE
from enquete.operators import comparisons
from enquete.plans import reports
from enquete.plans.sql_terms import WIDE
from tests.conftest import data_root, duck
from tests.helpers import answer, star

GOOD, BAD = "Sim", "Não"


def scored(rows):
    """(course, question, score) of answers in contract order."""
    score = {**dict.fromkeys(WIDE_POSITIVE, 100.0), **dict.fromkeys(WIDE_NEGATIVE, 0.0)}
    return [(r[4], r[1], score[r[2].strip()]) for r in rows if r[4] is not None and r[2] and r[2].strip() in score]


def least_squares(rows):
    """Per course: answers, mean, adjusted mean and group, from one dense system for each group."""
    group = {c: c for c, _, _ in rows}
    by_question = defaultdict(set)
    for c, q, _ in rows:
        by_question[q].add(c)
    for _ in group:
        for courses in by_question.values():
            low = min(group[c] for c in courses)
            group.update(dict.fromkeys(courses, low))
    out = {}
    for g in set(group.values()):
        own = [r for r in rows if group[r[0]] == g]
        courses, questions = sorted({r[0] for r in own}), sorted({r[1] for r in own})
        a = np.zeros((len(own) + 1, len(courses) + len(questions)))
        for i, (c, q, _) in enumerate(own):
            a[i, courses.index(c)] = a[i, len(courses) + questions.index(q)] = 1
            a[-1, len(courses) + questions.index(q)] += 1
        values = np.linalg.lstsq(a, np.array([*(r[2] for r in own), 0.0]), rcond=None)[0]
        for i, c in enumerate(courses):
            scores = [s for k, _, s in own if k == c]
            out[c] = (len(scores), np.mean(scores), values[i], g)
    return out


def assert_adjusted(found, rows):
    want = least_squares(rows)
    got = {r["cod_curso"]: (r["respostas"], r["media"], r["ajustada"], r["grupo"]) for r in found.collect()}
    assert got.keys() == want.keys()
    for course, values in want.items():
        assert got[course] == pytest.approx(values, abs=1e-7), course


def test_adjusted_scores_equal_a_dense_solution(spark):
    rng = np.random.default_rng(5)
    rows = [answer(GOOD if rng.random() < 0.2 + q / 12 else BAD, id_pergunta=q, curso=c, form=int(rng.integers(9)))
            for c in range(1, 9) for q in range(1, 10) for _ in range(int(rng.integers(0, 4))) if (c % 3 == 0) == (q % 3 == 0)]
    chain = [answer(s, id_pergunta=q, curso=c) for c in range(20, 40) for q, s in ((c + 80, GOOD), (c + 81, BAD if c % 3 else GOOD))]
    odd = [answer(GOOD, curso=None), answer("sim", curso=50), answer(None, curso=50), answer(f" {BAD} ", id_pergunta=300, curso=51)]
    rows += chain + odd + chain[:3]
    assert_adjusted(comparisons.adjusted_course_scores(star(spark, rows).fact), scored(rows))


def test_equally_asked_courses_keep_their_mean(spark):
    rows = [answer(GOOD if (c * q) % 3 else BAD, id_pergunta=q, curso=c) for c in (1, 2, 3) for q in (1, 2, 4, 5)]
    for r in comparisons.adjusted_course_scores(star(spark, rows).fact).collect():
        assert r["ajustada"] == pytest.approx(r["media"]) and r["grupo"] == 1


def test_no_answers_give_no_courses(spark):
    empty = star(spark, [])
    assert comparisons.adjusted_course_scores(empty.fact).count() == 0
    assert comparisons.course_differences(empty).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_errors_cancel_out_for_every_course_and_question(spark, dataset):
    root = data_root(dataset)
    rows = duck(root).execute(f"SELECT cod_curso, id_pergunta, {WIDE} AS s FROM f_avaliacao WHERE cod_curso IS NOT NULL AND s IS NOT NULL").fetchall()
    found = {r["cod_curso"]: r for r in reports.adjusted_course_scores(spark, root).collect()}
    assert found.keys() == {c for c, _, _ in rows} and sum(r["respostas"] for r in found.values()) == len(rows)
    left = defaultdict(list)
    for c, q, s in rows:
        left[q].append(s - found[c]["ajustada"])
    value = {q: np.mean(e) for q, e in left.items()}  # the best value of a question, given the courses'
    errors = defaultdict(float)
    for c, q, s in rows:
        errors[c] += s - found[c]["ajustada"] - value[q]
    assert max(map(abs, errors.values())) < 1e-5


def differences(rows):
    """course_differences from (course, form, axis, score) rows, form by form."""
    forms = defaultdict(lambda: [0, 0.0])
    for c, f, e, s in rows:
        forms[c, e, f][0] += 1
        forms[c, e, f][1] += s

    def side(own):
        n, total = sum(x[0] for x in own), sum(x[1] for x in own)
        if not n:
            return 0, None, 0.0
        m = total / n
        v = len(own) / max(len(own) - 1, 1) * sum((x[1] - m * x[0]) ** 2 for x in own) / n ** 2
        return len(own), m, v

    out = {}
    for c, e in {(c, e) for c, e, _ in forms}:
        (n, m, v), (n_o, m_o, v_o) = (side([x for (k, a, _), x in forms.items() if a == e and (k == c) == same]) for same in (True, False))
        z = (m - m_o) / math.sqrt(v + v_o) if min(n, n_o) >= 30 and v + v_o > 1e-15 else None
        out[c, e] = [n, m, m_o, z, None]
    tested = sorted((math.erfc(abs(r[3]) / math.sqrt(2)), k) for k, r in out.items() if r[3] is not None)
    last = max([i for i, (p, _) in enumerate(tested, 1) if p <= 0.05 * i / len(tested)], default=0)
    for i, (_, k) in enumerate(tested, 1):
        out[k][4] = i <= last
    return out


def assert_differences(found, rows):
    want = differences(rows)
    got = {(r[0], r[1]): list(r[2:]) for r in found.collect()}
    assert got.keys() == want.keys()
    for k, values in want.items():
        assert got[k] == [v if v is None or isinstance(v, bool) else pytest.approx(v, rel=1e-9, abs=1e-9) for v in values], k


def test_differences_equal_a_direct_computation(spark):
    rng = np.random.default_rng(3)
    chance = {1: 0.3, 2: 0.5, 3: 0.52, 4: 0.9, 5: 1.0}
    rows = [answer(GOOD if rng.random() < p else BAD, id_pergunta=q, curso=c, form=f)
            for c, p in chance.items() for f in range(20 if c == 4 else 45) for q in (1, 2, 2) if rng.random() < 0.8]
    rows += [answer(GOOD, id_pergunta=3, curso=c, form=f) for c in (1, 2) for f in range(40)]  # nobody differs
    rows += [answer(GOOD, curso=None), answer("?", curso=9)]
    questions = [(1, 1, "Infra", "a"), (2, 2, "Did", "b"), (3, 3, "Same", "c")]
    tables = star(spark, rows, questions=questions, categories=[("Infra", "I"), ("Did", "D"), ("Same", "S")])
    axis = {1: "I", 2: "D", 3: "S"}
    found = comparisons.course_differences(tables)
    assert_differences(found, [(r[4], r[0], axis[r[1]], 100.0 * (r[2] == GOOD)) for r in rows if r[4] and r[2] in (GOOD, BAD)])
    assert {r["destaque"] for r in found.collect()} == {True, False, None}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_differences_of_stored_answers(spark, dataset):
    root = data_root(dataset)
    rows = duck(root).execute(f"""SELECT cod_curso, id_pesquisa, grupo_pergunta, s FROM ({reports._SCORED})
        x(id_pesquisa, cod_curso, cod_disciplina, grupo_pergunta, s) WHERE s IS NOT NULL AND cod_curso IS NOT NULL
        AND grupo_pergunta IS NOT NULL""").fetchall()
    assert_differences(reports.course_differences(spark, root), rows)
