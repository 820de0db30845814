"""Queries without exact reference SQL, checked against brute force in pandas at sf0.01."""

import json
import math
import os
import re

import pandas as pd
import pytest

from veilframe.functions.fold import fold_text
from veilframe.plans import files, masking, profiles


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _amount(text):
    if text is None:
        return None
    s = re.sub(r"eur|usd|chf|€|\$", "", text.lower())
    s = re.sub(r"[\s\x1c-\x1f\x85\xa0  -     　'’]", "", s)
    m = re.fullmatch(r"([0-9]{1,3}(?:[.,][0-9]{3})+|[0-9]+)(?:[.,]([0-9]{1,2}))?(k?)", s)
    if not m:
        return None
    v = float(re.sub(r"[.,]", "", m.group(1)) + "." + (m.group(2) or "0")) * (1000 if m.group(3) else 1)
    return v if v < 1e16 else None


def test_quantiles_within_rank_error(spark, folder):
    u = pd.read_parquet(os.path.join(folder, "users_raw.parquet"))
    u["amount"] = u.salary.map(_amount)
    u["country_n"] = u.country.map(lambda c: None if c is None else c.strip().upper())
    got = {r.country: r for r in profiles.approx_salary_quantiles(spark, folder).collect()}
    for country, g in u.groupby(u.country_n.fillna("<null>")):
        vals = sorted(g.amount.dropna())
        key = None if country == "<null>" else country
        if not vals:
            assert key not in got
            continue
        r = got[key]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, float(r.p50)), (0.9, float(r.p90))):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_email_estimates(spark, folder):
    u = pd.read_parquet(os.path.join(folder, "users_raw.parquet"))
    e = u.email.dropna().map(lambda s: s.strip().lower())
    dom = e.map(lambda s: s.rsplit("@", 1)[1] if "@" in s else None)
    exact = pd.DataFrame({"e": e, "d": dom}).groupby(dom.fillna("<null>")).e.nunique().to_dict()
    got = {r.domain or "<null>": r.distinct_emails_est for r in profiles.approx_distinct_emails(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (10 if n < 200 else 0.05 * n)


def test_documents_fold_like_python(spark, folder):
    docs = pd.read_parquet(os.path.join(folder, "documents.parquet"))
    got = {r.doc_id: (r.text_ascii, r.changed) for r in masking.fold_documents_ascii(spark, folder).collect()}
    for doc_id, text in zip(docs.doc_id, docs.text):
        want = None if text is None else fold_text(text)
        assert got[doc_id] == (want, None if text is None else want != text)


def test_iban_report_like_python(spark, folder):
    u = pd.read_parquet(os.path.join(folder, "users_raw.parquet"))
    got = {r.id: (r.iban_norm, r.country_code, r.valid) for r in profiles.iban_check_report(spark, folder).collect()}
    for i, iban in zip(u.id, u.iban):
        if iban is None:
            assert i not in got
            continue
        norm = re.sub(r"\s", "", iban).upper()
        ok = bool(re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", norm)) and int(
            "".join(str(int(c, 36)) for c in norm[4:] + norm[:4])) % 97 == 1
        assert got[i] == (norm, norm[:2] if len(norm) >= 2 else None, ok)


def _records(folder):
    f = pd.read_parquet(os.path.join(folder, "user_files.parquet"))
    out = []
    for path, mtime, content in zip(f.path, f.modification_time, f.content):
        b = bytes(content)
        text = None
        for enc, body in (("utf-8", b[3:] if b.startswith(b"\xef\xbb\xbf") else None), ("utf-8", b), ("cp1252", b)):
            if body is None:
                continue
            try:
                text = body.decode(enc)
                break
            except UnicodeDecodeError:
                continue
        try:
            arr = json.loads(text) if text is not None else None
        except ValueError:
            arr = None
        if not isinstance(arr, list) or not all(isinstance(o, dict) for o in arr):
            continue
        for pos, o in enumerate(arr, 1):
            i = o.get("id")
            i = i if isinstance(i, int) and not isinstance(i, bool) else (int(i) if isinstance(i, str) and i.isascii() and i.isdigit() else None)
            out.append((path, pos, i, o.get("full_name"), o.get("email"), o.get("salary"), mtime))
    return pd.DataFrame(out, columns=["path", "position", "id", "full_name", "email", "salary", "mtime"])


def test_file_record_dedupe_and_constraints(spark, folder):
    r = _records(folder)
    keyed = r[r.id.notna()].sort_values(["mtime", "path", "position"])
    want = {int(i): (g.iloc[-1].path, g.iloc[-1].position) for i, g in keyed.groupby("id")}
    got = {x.id: (x.path, x.position) for x in files.dedupe_file_records(spark, folder).collect()}
    assert got == want
    counts = r.id.value_counts()
    expected = set()
    for row in r.itertuples():
        if pd.isna(row.id):
            expected.add((row.path, row.position, "null_id"))
        elif counts[row.id] > 1:
            expected.add((row.path, row.position, "duplicate_id"))
        for col, n in (("full_name", 255), ("email", 255), ("salary", 50)):
            v = getattr(row, col)
            if isinstance(v, str) and len(v) > n:
                expected.add((row.path, row.position, f"{col}_too_long"))
    got = {(x.path, x.position, x.rule) for x in files.check_record_constraints(spark, folder).collect()}
    assert got == expected


def test_classifier_held_out_accuracy(spark, folder):
    rows = {r.column_name: r for r in profiles.pii_column_classifier(spark, folder).collect()}
    assert set(rows) == {"full_name", "email", "salary", "street_address", "iban", "country"}
    assert not rows["country"].personal and rows["iban"].suggested_method == "fake_iban"
    for r in rows.values():
        assert r.holdout_accuracy >= 0.9
