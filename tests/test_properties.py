"""Property tests: column rules against plain-Python versions on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heatgrid.functions.sites import site_code

SITE = re.compile(r"[MSCOR]{2}[0-9]{4,5}")


def python_site_code(ne: str):
    m = SITE.search(ne)
    if not m:
        return None
    code = m.group(0)
    return code[:2] + code[-4:] if len(code) == 7 else code


def python_mean(text: str):
    values = []
    for line in re.split(r"[\r\n]", text):
        if "Temp:" in line:
            for tok in line.split("Temp:", 1)[1].strip().split(" "):
                if tok.isascii() and tok.isdigit():
                    values.append(int(tok))
    return float(math.trunc(sum(values) / len(values))) if values else None


names = st.text(alphabet="MSCORmx_0123456789L", max_size=12)
tokens = st.sampled_from(["41", "42", "-3", "40.5", "C", "n/a", "", "7", "\t9", "100"])
capture_lines = st.lists(tokens, max_size=5).map(lambda ts: "Temp: " + " ".join(ts))
captures = st.lists(st.one_of(capture_lines, st.just("banner"), st.just("Temp:")), max_size=4).map("\r\n".join)


@settings(max_examples=8, deadline=None)
@given(st.lists(names, min_size=1, max_size=60))
def test_site_code_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ne string")
    got = [r[0] for r in df.select(site_code(F.col("ne"))).collect()]
    assert got == [python_site_code(v) for v in values]
