"""Pooled, age-wise and bootstrapped summaries of studies against direct calculations."""

from __future__ import annotations

import math
import re
from statistics import median

import numpy as np
import pytest
from cohortlens.plans import studies
from cohortlens.plans import trends as jobs

COUNTS = "year_published int, cases long, sample_size long"


def _plain_pooling(rows):
    y = [math.log(cases / size) for cases, size in rows]
    v = [1 / cases - 1 / size for cases, size in rows]
    w = [1 / x for x in v]
    mean = sum(a * b for a, b in zip(w, y, strict=True)) / sum(w)
    q = sum(a * (b - mean) ** 2 for a, b in zip(w, y, strict=True))
    extra = q - (len(rows) - 1)
    tau2 = extra / (sum(w) - sum(a * a for a in w) / sum(w)) if len(rows) > 1 and extra > 0 else 0
    u = [1 / (x + tau2) for x in v]
    pooled, error = sum(a * b for a, b in zip(u, y, strict=True)) / sum(u), 1 / math.sqrt(sum(u))
    return (len(rows), *[1000 * math.exp(pooled + z * error) for z in (0, -1.96, 1.96)], tau2, extra / q if tau2 else 0)


def test_prevalence_by_age(spark, data_root):
    folder = f"{data_root}/sf0.001"
    number = r"\d+(?:\s*\.\s*\d+)?"
    ages: dict = {}
    for r in studies.current_study_versions(spark, folder).collect():
        if r.sample_size is None or r.number_of_cases is None or r.age_range is None:
            continue
        span = re.search(rf"({number})\s*to\s*({number})", r.age_range)
        alone = re.fullmatch(rf"\s*({number})\s*", r.age_range)
        if span or alone:
            low, high = (float(re.sub(r"\s", "", x)) for x in (span.groups() if span else alone.groups() * 2))
            value = (r.asd_prevalence_estimate_per or "").strip()
            value = float(value) if re.fullmatch(r"\d+(\.\d*)?", value) else None
            for age in range(int(low), min(int(high), 120) + 1):
                ages.setdefault(age, []).append((value, span is None))
    expected = {age: (len(own), sum(single for _, single in own), median(known) if (known := [x for x, _ in own if x is not None]) else None)
                for age, own in ages.items()}
    found = {r.age: (r.studies, r.single_age_studies, r.median_prevalence) for r in jobs.prevalence_by_age(spark, folder).collect()}
    assert found == expected and any(single for _, single, _ in found.values())
