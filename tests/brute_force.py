"""Plain Python reference implementations of the statistics, from their textbook definitions."""

import math
from collections import Counter
from fractions import Fraction
from statistics import NormalDist, median

import numpy as np

NORMAL = NormalDist()
Z = NORMAL.inv_cdf(0.975)


def safe_divide(a, b):
    return None if a is None or not b else a / b


def to_fraction(number: float) -> Fraction:
    return Fraction(str(number))


def round_ratio(a: int, b: int, places: int) -> float | None:
    return (
        math.floor(Fraction(a, b) * 10**places + Fraction(1, 2)) / 10**places
        if b
        else None
    )


def clamp_p_value(p: float) -> float:
    return 0.0 if p < 1e-300 else min(p, 1.0)


def two_sided(z: float) -> float:
    return clamp_p_value(math.erfc(abs(z) / math.sqrt(2)))


def chi_square_tail(x: float, dof: int) -> float:
    """Compute the chi-square survival function using the finite series for integer ``dof``."""
    if x == 0:
        return 1.0
    powers = np.arange(dof / 2 - 1, -0.25, -1)
    series = sum(
        math.exp(k * math.log(x / 2) - x / 2 - math.lgamma(k + 1)) for k in powers
    )
    return clamp_p_value(series + (math.erfc(math.sqrt(x / 2)) if dof % 2 else 0))


def z_test(successes_a: int, n_a: int, successes_b: int, n_b: int) -> dict:
    a = safe_divide(successes_a, n_a)
    b = safe_divide(successes_b, n_b)
    difference = None if None in (a, b) else b - a
    z = p = ci_low = ci_high = None
    if difference is not None and a <= 1 and b <= 1:
        pooled = (successes_a + successes_b) / (n_a + n_b)
        z = safe_divide(
            difference, math.sqrt(pooled * (1 - pooled) * (1 / n_a + 1 / n_b))
        )
        p = None if z is None else two_sided(z)
        margin = Z * math.sqrt(a * (1 - a) / n_a + b * (1 - b) / n_b)
        ci_low = difference - margin
        ci_high = difference + margin
    return {
        "rate_a": a,
        "rate_b": b,
        "absolute_diff": difference,
        "relative_lift": safe_divide(difference, a),
        "z_stat": z,
        "p_value": p,
        "ci_low": ci_low,
        "ci_high": ci_high,
    }


def compare_segments(counts: list[dict]) -> list[dict]:
    families = {}
    for row in counts:
        if row["segment"] is not None:
            family = families.setdefault((row["dimension"], row["metric"]), {})
            family[row["segment"]] = row["successes"], row["trials"]
    results = []
    for (dimension, metric), family in families.items():
        largest_segment = min(
            (-trials, segment) for segment, (_, trials) in family.items()
        )[1]
        baseline = "desktop" if dimension == "device_category" else largest_segment
        other_segments = family.keys() - {baseline} if baseline in family else ()
        tests = {
            segment: z_test(*family[baseline], *family[segment])
            for segment in other_segments
        }
        sorted_p = sorted(
            t["p_value"] for t in tests.values() if t["p_value"] is not None
        )
        for segment, test in tests.items():
            adjusted = None
            if test["p_value"] is not None:
                prefix = [p for p in sorted_p if p <= test["p_value"]]
                adjusted = min(
                    1.0, max((len(sorted_p) - j) * p for j, p in enumerate(prefix))
                )
            results.append(
                {
                    "dimension": dimension,
                    "metric": metric,
                    "segment": segment,
                    "baseline": baseline,
                }
                | test
                | {
                    "p_adjusted": adjusted,
                    "significant": adjusted is not None and adjusted < 0.05,
                }
            )
    return results


def chi_square(pairs: list[tuple]) -> dict:
    observed, n = Counter(pairs), len(pairs)
    rows = Counter(row for row, _ in pairs)
    columns = Counter(column for _, column in pairs)
    dof = (len(rows) - 1) * (len(columns) - 1)
    chi2 = 0.0
    for row in rows if dof else ():
        for column in columns:
            expected = rows[row] * columns[column] / n
            deviation = max(
                abs(observed[row, column] - expected) - (0.5 if dof == 1 else 0), 0
            )
            chi2 += deviation**2 / expected
    v = math.sqrt(chi2 / n / (min(len(rows), len(columns)) - 1)) if dof else None
    return {
        "chi2": chi2,
        "p_value": chi_square_tail(chi2, dof),
        "dof": dof,
        "n": n,
        "cramers_v": v,
    }


def mann_whitney(a: list[float], b: list[float]) -> dict:
    names = ("u_stat", "p_value", "rank_biserial", "median_a", "median_b")
    sizes = {"n_a": len(a), "n_b": len(b)}
    if not a or not b:
        return sizes | dict.fromkeys(names)
    u = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in a for y in b)
    n_pairs, n = len(a) * len(b), len(a) + len(b)
    tie_term = sum(t**3 - t for t in Counter(a + b).values())
    variance = n_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
    z = safe_divide(abs(u - n_pairs / 2) - 0.5, math.sqrt(variance))
    p = None if z is None else clamp_p_value(math.erfc(z / math.sqrt(2)))
    return sizes | dict(
        zip(names, (u, p, 1 - 2 * u / n_pairs, median(a), median(b)), strict=True)
    )


def solve_noncentrality(power: float = 0.8, alpha: float = 0.05) -> float:
    z = -NORMAL.inv_cdf(alpha / 2)
    low = 0.0
    high = 50.0
    for _ in range(100):
        d = (low + high) / 2
        low, high = (
            (d, high) if NORMAL.cdf(d - z) + NORMAL.cdf(-d - z) < power else (low, d)
        )
    return low


def sample_size(p: float, q: float, power: float = 0.8, alpha: float = 0.05) -> int:
    h = 2 * math.asin(math.sqrt(q)) - 2 * math.asin(math.sqrt(p))
    return math.ceil(2 * (solve_noncentrality(power, alpha) / h) ** 2)


def logit(
    rows: list[dict], outcome: str, numeric_cols: list[str], ref_levels: dict[str, str]
) -> list[dict]:
    """Fit a logistic regression using Newton's method on the dense design matrix."""
    rows = [
        row
        for row in rows
        if all(row[name] is not None for name in [*numeric_cols, *ref_levels])
    ]
    levels = sorted({(factor, row[factor]) for row in rows for factor in ref_levels})
    separated_levels = {
        (f, v)
        for f, v in levels
        if len({row[outcome] for row in rows if row[f] == v}) == 1
    }
    rows = [
        row
        for row in rows
        if not any((factor, row[factor]) in separated_levels for factor in ref_levels)
    ]
    dummy_terms = {f"{f}: {v}": (f, v) for f, v in levels if v != ref_levels[f]}
    columns = {
        "Intercept": [1] * len(rows),
        **{name: [row[name] for row in rows] for name in numeric_cols},
        **{
            t: [row[f] == v for row in rows]
            for t, (f, v) in dummy_terms.items()
            if (f, v) not in separated_levels
        },
    }
    x = np.array(list(columns.values()), float).T
    y = np.array([r[outcome] for r in rows], float)
    estimates = {}
    if rows and np.linalg.matrix_rank(x) == len(columns):
        beta = np.zeros(len(columns))
        for _ in range(20):
            p = (1 + np.tanh(x @ beta / 2)) / 2
            covariance = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
            step = covariance @ x.T @ (y - p)
            beta += step
        if np.abs(step).max() < 1e-8:
            for term, coef, std_err in zip(
                columns, beta, np.sqrt(np.diag(covariance)), strict=True
            ):
                log_odds = coef, coef - 1.959964 * std_err, coef + 1.959964 * std_err
                estimates[term] = *map(math.exp, log_odds), two_sided(coef / std_err)
    names = ("term", "odds_ratio", "ci_low", "ci_high", "p_value", "sessions")
    return [
        dict(
            zip(names, (term, *estimates.get(term, [None] * 4), len(rows)), strict=True)
        )
        for term in ["Intercept", *numeric_cols, *dummy_terms]
    ]
