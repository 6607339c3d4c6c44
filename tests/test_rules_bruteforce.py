"""The year and value rules against a plain-Python statement of them, on generated texts."""

from __future__ import annotations

import math
import random
import re

from panelforge.functions.parsing import parse_value, parse_year

ALPHABET = "0123456789+-.,eE /Q%aIifnNyt"


def year_rule(text):
    if text is None:
        return None
    head = text.split("-", 1)[0].strip(" ")
    m = re.fullmatch(r"\+?([0-9]+)(\.[0-9]+)?", head)
    if not m:
        return None
    y = int(m.group(1))
    return y if y <= 2147483647 else None


def value_rule(text):
    if text is None:
        return None
    s = text.replace(",", "")
    if not re.fullmatch(r"\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity|NaN)\s*", s):
        return None
    return float(s.strip())


def generated_texts(n=3000, seed=11):
    rng = random.Random(seed)
    seeds = ["2024", "2024-05", " 2024 ", "2024.0", "1,234.5", "9,25", "1e3", "Infinity", "-Infinity", "NaN", "+7"]
    out = [None, ""]
    for _ in range(n):
        if rng.random() < 0.3:
            base = rng.choice(seeds)
            pos = rng.randrange(len(base) + 1)
            out.append(base[:pos] + rng.choice(ALPHABET) + base[pos:])
        else:
            out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 8))))
    return out


def same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_rules_match_plain_python(spark):
    texts = generated_texts()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_year("t").alias("y"), parse_value("t").alias("v")).collect()
    bad = [(r.t, r.y, year_rule(r.t), r.v, value_rule(r.t)) for r in rows
           if not (same(r.y, year_rule(r.t)) and same(r.v, value_rule(r.t)))]
    assert not bad, bad[:10]
