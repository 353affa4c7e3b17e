"""Holders of secrets, against SQL and on made-up files."""

import hashlib
import os

import duckdb
import pytest

from advancescore.llm.secret_owners import SECRET_HOLDERS_SQL, secret_holders, secret_ownership

FILES = "owner string, repository string, text string, FILES int"
# credentials made up for the tests
FIRST, SECOND, THIRD = "a1" * 10, "B_-/+" * 4 + "key", "0" * 5000


def held(files) -> dict:
    return {(r.OWNER, r.REPOSITORY, r.SECRET_SHA256): (r.FILES, r.OWNERS) for r in secret_holders(files).collect()}


def sha(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_equals_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW repo_files AS SELECT * FROM read_parquet('{os.path.join(tables_dir, 'repo_files.parquet')}')")
    got = secret_ownership(spark, tables_dir).collect()
    expected = con.execute(SECRET_HOLDERS_SQL).fetchall()
    assert got and sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_forms_owners_and_odd_rows(spark):
    rows = [
        ("o", "r", f"API_KEY = '{FIRST}'\nmyToken\":\t \"{FIRST}\"", 1),
        ("o", "r", f"é password='{FIRST}'", 1),
        (None, "r", f"Secret:'{FIRST}'", 1),
        # the end of one value is the name of the next assignment
        ("o", None, f"key=\"{SECOND}\"='{FIRST}'", 1),
        ("p", "r", "pass" + f"word = '{THIRD}'" + " " * 200_000, 1),
        # no quotes, different quotes, too short, other characters, a line break
        ("p", "r", f"key={FIRST} key='{FIRST}\" key='{FIRST[:19]}' key='{FIRST}.' key=\n'{FIRST}'", 1),
        ("p", "r", None, 1),
        (None, None, "", None),
    ]
    files = spark.createDataFrame(rows, FILES)
    assert held(files) == {
        ("o", "r", sha(FIRST)): (2, 2),
        (None, "r", sha(FIRST)): (1, 2),
        ("o", None, sha(SECOND)): (1, 1),
        ("o", None, sha(FIRST)): (1, 2),
        ("p", "r", sha(THIRD)): (1, 1),
    }
    assert held(files.limit(0)) == {}
