import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from opstally.llm import quality_rules, queries
from opstally.llm.robust_covariance import RobustCovariance, chi_square_quantile
from opstally.llm.text_statistics import text_statistics
from tests.llm.corpora import make_documents, make_edge_case_documents, generate_text
from tests.support import evaluate, read_rows, collect_records, collect_tuples

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_statistics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "a ",
        "É# ",
        "\n",
        " \n",
        "\x0b",
        "\u00a0",
        "😀|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += ["", "x " * 8, "x " * 9, "1 2 3 4 5 6 7 8 - 1 2 3 4 5 6 7 8"]
    actual = evaluate(spark, text_statistics, texts)
    assert [[row[name] for name in BASE_METRICS] for row in actual] == list(
        map(plain_statistics, texts)
    )
    assert [row["n_repeat_words"] for row in actual[-3:]] == [0, 9, 16]


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.5, 5) == pytest.approx(4.351, abs=1e-3)


@pytest.mark.usefixtures("as_if_large")
def test_estimates_tolerate_one_third_outliers_and_capture_correlation(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 2_000)
    sample = np.vstack(
        [[[1.5, -1.5]], inliers, rng.normal([6, -3], 0.5, (1_000, 2))]
    ).round(2)
    combined = np.vstack([sample, sample + 100])
    columns = {
        "group": np.repeat(["a", "b"], len(sample)),
        "point_id": np.arange(len(combined)),
    }
    points = spark.createDataFrame(
        pa.table({**columns, "x": combined[:, 0], "y": combined[:, 1]})
    )

    estimator = RobustCovariance({"x": 0.01, "y": 0.01})
    estimates = estimator.fit(points)
    estimate_a, estimate_b = collect_records(estimates.orderBy("group"))
    mean = np.array([estimate_a["mean_0"], estimate_a["mean_1"]])
    cholesky = np.array(
        [
            [estimate_a["factor_0_0"], 0],
            [estimate_a["factor_1_0"], estimate_a["factor_1_1"]],
        ]
    )
    assert mean == pytest.approx([0, 0], abs=0.1)
    assert cholesky @ cholesky.T == pytest.approx(covariance, abs=0.15)
    assert estimate_b["mean_0"] == pytest.approx(100, abs=0.1)

    distances_df = estimator.with_distance(
        points.filter("group = 'a'"), estimates
    ).orderBy("point_id")
    distances = distances_df.toArrow()["squared_distance"].to_numpy()
    whitened = np.linalg.solve(cholesky, (sample - mean).T)
    assert distances == pytest.approx((whitened**2).sum(axis=0))
    # The first point is a multivariate outlier: neither coordinate is unusual on its own.
    assert min(distances[0], *distances[-1_000:]) > chi_square_quantile(0.9999, 2)


def make_points_df(spark, samples):
    rows = [
        (str(n), i, *point)
        for n, sample in enumerate(samples)
        for i, point in enumerate(sample)
    ]
    return spark.createDataFrame(
        rows, "group string, point_id long, x double, y double"
    )


def test_small_group_fits_match_exhaustive_subset_search(spark):
    rng = np.random.default_rng(4)
    samples = rng.multivariate_normal([0, 0], [[1, 0.8], [0.8, 1]], (6, 13))
    samples[:, :2] += rng.normal([3, -3], 1, (6, 2, 2))
    # With a third outlier, one subset is clearly the best.
    samples = np.vstack(
        [samples + (np.arange(13) == 2)[:, None] * [-3, 3], samples[:4]]
    )
    estimator = RobustCovariance({"x": 1e-6, "y": 1e-6}, support=0.75, tolerance=1e-9)
    estimates = collect_records(
        estimator.fit_raw(make_points_df(spark, samples.tolist())).orderBy("group")
    )
    ranks = []
    for sample, estimate in zip(samples, estimates, strict=True):
        subsets = np.array(list(combinations(sample, 10)))
        subsets = sorted(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
        mean = pytest.approx([estimate["mean_0"], estimate["mean_1"]])
        ranks.append([list(np.mean(subset, axis=0)) for subset in subsets].index(mean))
    # When several of the 286 subsets nearly tie, concentration steps may stop at a local minimum.
    assert ranks[:6] == [0] * 6 and max(ranks) < 3


def test_fit_converges_to_a_fixed_point(spark):
    samples = np.random.default_rng(2).lognormal(size=(3, 40, 2))
    estimator = RobustCovariance({"x": 1e-6, "y": 1e-6}, support=0.5, tolerance=1e-9)
    estimates = collect_records(
        estimator.fit_raw(make_points_df(spark, samples.tolist())).orderBy("group")
    )
    for sample, estimate in zip(samples, estimates, strict=True):
        mean = np.array([estimate["mean_0"], estimate["mean_1"]])
        cholesky = np.array(
            [
                [estimate["factor_0_0"], 0],
                [estimate["factor_1_0"], estimate["factor_1_1"]],
            ]
        )
        distances = (np.linalg.solve(cholesky, (sample - mean).T) ** 2).sum(axis=0)
        nearest_points = sample[np.argsort(distances)[: round(estimate["n"])]]
        assert nearest_points.mean(axis=0) == pytest.approx(mean)


def test_shrinkage_toward_prior_decreases_with_group_size(spark):
    square = [[1.0, 0.0], [1.0, 2.0], [3.0, 0.0], [3.0, 2.0]]
    estimator = RobustCovariance({"x": 0.01, "y": 0.01}, support=0.95)
    points = make_points_df(spark, [square, square * 5, square * 500])
    prior = estimator.prior("20", [0.0, 0.0], [2.0, 2.0])
    estimates = estimator.fit(
        points, points.select("group").distinct().select("group", prior)
    )
    means = [row["mean_0"] for row in collect_records(estimates.orderBy("group"))]
    assert means == pytest.approx([2 * n / (n + 20) for n in (4, 20, 2_000)])


def test_rejects_multivariate_outliers_with_typical_individual_metrics(spark):
    def generate_sentences(seed, capital_interval, period_interval):
        words = [word.strip("äé") + "ba" for word in generate_text(seed, 600).split()]
        words[::capital_interval] = map(str.capitalize, words[::capital_interval])
        words[::-period_interval] = [
            f"{word[:-1]}." for word in words[::-period_interval]
        ]
        return " ".join(words)

    rows = [(n, generate_sentences(n, 6 + n % 10, 6 + n % 10)) for n in range(120)]
    rows += [(n, rows[0][1]) for n in range(120, 400)]
    rows += [
        (500, generate_sentences(500, 7, 14)),
        (501, generate_sentences(501, 14, 7)),
    ]
    verdicts = quality_rules.evaluate_quality(
        make_documents(spark, rows), prior_texts=5
    )
    assert collect_tuples(verdicts.filter("NOT kept"), "doc_id") == {(500,), (501,)}


def test_outliers_are_detected_per_language_and_source(spark):
    def generate_table_text(seed):
        return generate_text(seed, 100).replace(" ", " | ")

    rows = [(n, generate_text(n, 100), "en", "news") for n in range(150)]
    rows += [(n, generate_table_text(n), "en", "tables") for n in range(200, 260)]
    rows += [
        (300, generate_table_text(0), "en", "news"),
        (301, generate_table_text(0), "en", "x"),
        (302, generate_table_text(0), "la", "x"),
    ]
    rows += [
        (303, generate_text(0, 19), "en", "news"),
        (304, generate_text(0, 20), "en", "news"),
    ]
    verdicts = collect_records(
        quality_rules.evaluate_quality(make_documents(spark, rows))
    )
    verdicts_by_id = {row["doc_id"]: row for row in verdicts}
    assert {doc_id for doc_id, row in verdicts_by_id.items() if not row["kept"]} == {
        300,
        301,
        302,
        303,
    }
    assert all(
        verdicts_by_id[n]["peers"] == f'["{lang}","{source}"]'
        for n, _, lang, source in rows
    )
    assert [doc_id for doc_id, row in verdicts_by_id.items() if row["base_failed"]] == [
        303
    ]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    verdicts = quality_rules.evaluate_quality(docs)
    actual = [
        (row["n_words"], row["kept"])
        for row in collect_records(verdicts.orderBy("doc_id"))
    ]
    assert (
        actual
        == [(0, False)] * 3 + [(120_000, True)] + [(80, True)] * 2 + [(70, True)] * 2
    )
    assert quality_rules.drop_rejected(docs, verdicts).count() == 5
    assert not collect_records(
        quality_rules.evaluate_quality(make_documents(spark, []))
    )


def test_job_keeps_clean_documents_and_rejects_low_quality_ones(spark, sample_dir):
    verdicts_by_id = {
        row["doc_id"]: row
        for row in collect_records(queries.quality_verdicts(spark, sample_dir))
    }
    for row in read_rows(sample_dir, "documents"):
        assert [
            verdicts_by_id[row["doc_id"]][name] for name in BASE_METRICS
        ] == plain_statistics(row["text"])
    kept_by_label = {0: [], 1: []}
    for label in read_rows(sample_dir, "labels"):
        if not verdicts_by_id[label["doc_id"]]["base_failed"]:
            kept_by_label[label["quality"]].append(
                verdicts_by_id[label["doc_id"]]["kept"]
            )
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.1
