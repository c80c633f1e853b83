"""Reading raw log files: several files, gzip, CRLF, hidden files, file order.

The log lines are made up for the test.
"""

from __future__ import annotations

import gzip
import os
import tempfile
import uuid

import pytest

from trailfold.plans import jobs

A = [
    "u1,web,v1,-,t,GET,P1,200,-,-",
    "u1,web,v1,-,t,GET,P1,200,-,-",
    "-,-,v1,-,t,GET,-,200,C1,-",
    "not a log line",
    "-,-,v2,-,t,GET,-,200,-, Red Hat ",
]
B = ["u2,ios,v1,-,t,GET,P2,200,-,-", "u2,ios,v2,-,t,GET,-,200,-,\U0001f600"]


@pytest.fixture(scope="module")
def folder(scratch):
    d = tempfile.mkdtemp(prefix="logs-", dir=scratch)
    with open(os.path.join(d, "access-1.log"), "w", newline="") as f:
        f.write("\r\n".join(A) + "\r\n")
    with gzip.open(os.path.join(d, "access-2.log.gz"), "wt", encoding="utf-8") as f:
        f.write("\n".join(B) + "\n")
    with open(os.path.join(d, ".hidden.log"), "w") as f:
        f.write("u9,web,v9,-,t,GET,P9,200,-,-\n")
    return d


def test_profiles_from_files(spark, folder):
    got = {r.app_id: (r.user_id, r.profile) for r in jobs.profiles_from_text(spark, os.path.join(folder, "*")).collect()}
    assert got == {
        "v1": ("u2@ios", "!!P1,##C1,!!P2"),
        "v2": ("u2@ios", "@@Red Hat,@@\U0001f600"),
    }


def test_files_fold_by_code_point_of_their_names(spark, scratch):
    d = tempfile.mkdtemp(prefix="names-", dir=scratch)
    for i, name in enumerate(["a 1.log", "a+1.log", "a-1.log", "a.log", "a1.log", "é.log"]):
        with open(os.path.join(d, name), "w") as f:
            f.write(f"-,-,v,-,t,GET,P{i},200,-,-\n")
    (row,) = jobs.profiles_from_text(spark, os.path.join(d, "*")).collect()
    assert row.profile == ",".join(f"!!P{i}" for i in range(6))


def test_invalid_utf8_becomes_replacement(spark, scratch):
    d = tempfile.mkdtemp(prefix="bad-utf8-", dir=scratch)
    # A deliberately damaged byte in the product field, made up for the test.
    with open(os.path.join(d, "access.log"), "wb") as f:
        f.write(b"u,c,v3,-,t,GET,P\xff1,200,-,-\n")
    got = jobs.profiles_from_text(spark, os.path.join(d, "*")).collect()
    assert [(r.app_id, r.profile) for r in got] == [("v3", "!!P�1")]
