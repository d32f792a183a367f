import re
import xml.etree.ElementTree as ET

import duckdb
import pytest

from forumlens.plans import dumps as jobs
from forumlens.schemas import ENTITIES, entity
from forumlens.sources import csvio


def _site(file):
    base = file.rsplit("/", 1)[-1]
    if "_" in base.split(".", 1)[0]:
        return re.sub(r" \(\d+\)$", "", base.split("_", 1)[1].split(".", 1)[0])
    return file.rsplit("/", 2)[-2].split(".", 1)[0]


def _entity(file):
    stem = re.match(r"[^._]*", file.rsplit("/", 1)[-1]).group(0).lower()
    return next((e.name for e in ENTITIES.values() if e.name.lower() == stem), None)


def brute_force(root):
    """Parse every dump line with Python's XML parser: (raw rows by entity, audit counts)."""
    lines = duckdb.sql(f"SELECT file, line_no, line FROM '{root}/dump_lines.parquet'").fetchall()
    raw, audit = {}, {}
    for file, _, line in lines:
        text = re.sub(r"\r$", "", line)
        ent = _entity(file)
        if ent is None or not re.match(r"\s*<row", text):
            continue
        key = (ent, _site(file))
        ok, rej = audit.get(key, (0, 0))
        try:
            el = ET.fromstring(text)
        except ET.ParseError:
            audit[key] = (ok, rej + 1)
            continue
        audit[key] = (ok + 1, rej)
        attrs = {k.lower(): v for k, v in el.attrib.items()}
        raw.setdefault(ent, []).append(
            tuple(attrs.get(a.lower()) for a in entity(ent).attributes) + (_site(file),))
    return raw, audit


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dump_case(request, data_root):
    root = f"{data_root}/{request.param}"
    return root, brute_force(root)


def _key(r):
    return tuple("" if x is None else x for x in r)


@pytest.mark.parametrize("name", ["Posts", "Users", "Comments", "Votes", "Badges", "Tags", "PostLinks", "PostHistory"])
def test_raw_parse_matches_brute_force(spark, dump_case, name):
    root, (raw, _) = dump_case
    query = getattr(jobs, f"xml_dump_to_raw_{name.lower()}")
    got = sorted((tuple(r) for r in query(spark, root).collect()), key=_key)
    assert got == sorted(raw.get(name, []), key=_key)


def test_audit_matches_brute_force(spark, dump_case):
    root, (_, audit) = dump_case
    got = {(r.entity, r.sites): (r.n_rows, r.n_rejected) for r in jobs.dump_load_audit(spark, root).collect()}
    assert got == audit


def test_incomplete_rows_are_written_to_quarantine(spark, odd, tmp_folder):
    # The second and third lines are cut off on purpose.
    lines = ['<row Id="1" Title="kept" />', '<row Id="2" Title="cut of', '  <row Id="3" Tags="x"', "</posts>"]
    schema = spark.read.parquet(f"{odd}/dump_lines.parquet").select("file", "line_no", "line").schema
    rows = [("Posts_alder.xml", n, line) for n, line in enumerate(lines, 1)] + [("Votes_alder.xml", 1, '<row Id="4"')]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_folder}/dump_lines.parquet")
    raw = jobs.dump_to_raw(spark, tmp_folder, "Posts", f"{tmp_folder}/out")
    kept = spark.read.parquet(f"{tmp_folder}/out/quarantine")
    assert [tuple(r) for r in raw.select("Id", "Title", "sites").collect()] == [("1", "kept", "alder")]
    assert sorted(map(tuple, kept.select("line_no", "line", "sites").collect())) == [
        (2, lines[1], "alder"), (3, lines[2], "alder")]


def test_csv_round_trip_is_exact(spark, dump_case):
    root, (raw, _) = dump_case
    got = sorted((tuple(r) for r in jobs.raw_csv_round_trip(spark, root).collect()), key=_key)
    assert got == sorted(raw.get("Posts", []), key=_key)


def test_csv_round_trip_odd_values(spark, tmp_folder):
    # Made-up values that stress quoting, nulls and white space.
    rows = [("a,b", 'q"uote', "line\nbreak\r\nx"), ("", None, "  lead trail  "), (None, "\\N", "tab\there é")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = csvio.write_raw_csv(df, f"{tmp_folder}/csv")
    back = csvio.read_raw_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=_key) == sorted(rows, key=_key)


def test_unknown_entity_fails(spark, sf001):
    with pytest.raises(ValueError):
        jobs.dump_to_raw(spark, sf001, "Widgets", "/nonexistent")


def test_read_all_sites_both_layouts(spark, tmp_folder):
    import os

    from forumlens.sources.dumps import read_all_sites

    # Made-up dump files in both layouts, with a byte-order mark, CRLF endings and a
    # record spread over two lines.
    text = ('﻿<?xml version="1.0" encoding="utf-8"?>\r\n<posts>\r\n'
            '  <row Id="1" PostTypeId="1" Title="" Body=" &lt;p&gt;a  b&lt;/p&gt;&#xA;" '
            'Tags="&lt;c++&gt;&lt;x-y&gt;" CreationDate="2018-01-01T23:59:00.123" />\r\n'
            '  <row Id="2" PostTypeId="2"\r\n   ParentID="1" Title="007" />\r\n</posts>\r\n')
    os.makedirs(f"{tmp_folder}/ai.example.com")
    with open(f"{tmp_folder}/ai.example.com/Posts.xml", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    with open(f"{tmp_folder}/Posts_ai.xml", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    with open(f"{tmp_folder}/Votes_ai.xml", "w", encoding="utf-8", newline="") as f:
        f.write('<votes>\n  <row Id="1" PostId="1" VoteTypeId="2" />\n</votes>\n')
    rows = read_all_sites(spark, tmp_folder, "posts").collect()
    assert len(rows) == 4 and {r.sites for r in rows} == {"ai"}
    one = [r for r in rows if r.Id == "1"][0]
    assert (one.Title, one.Body, one.Tags) == ("", " <p>a  b</p>\n", "<c++><x-y>")
    two = [r for r in rows if r.Id == "2"][0]
    assert (two.ParentId, two.Title, two.Body) == ("1", "007", None)


def test_country_codes_csv_keeps_leading_zeros(spark, tmp_folder):
    from forumlens.sources.tables import read_country_codes

    with open(f"{tmp_folder}/codes.csv", "w") as f:
        f.write("Name,country-code\nArgentina,032\nOman,512\n")
    got = sorted(map(tuple, read_country_codes(spark, f"{tmp_folder}/codes.csv").collect()))
    assert got == [("Argentina", "032"), ("Oman", "512")]


def _cast(value, spark_type):
    import datetime as dt

    from pyspark.sql import types as T

    if value is None or isinstance(spark_type, T.StringType):
        return value
    if isinstance(spark_type, (T.IntegerType, T.LongType)):
        if not re.fullmatch(r"[+-]?[0-9]+", value):
            return None
        n = int(value)
        bits = 31 if isinstance(spark_type, T.IntegerType) else 63
        return n if -(2 ** bits) <= n < 2 ** bits else None
    if isinstance(spark_type, T.TimestampNTZType):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", value):
            return None
        try:
            return dt.datetime.fromisoformat(value)
        except ValueError:
            return None
    if isinstance(spark_type, T.BooleanType):
        return {"true": True, "false": False}.get(value.lower())
    raise TypeError(spark_type)


def _typed_key(r):
    return tuple((x is None, str(x)) for x in r)


def _greatest(rows, names, key):
    others = [i for i, n in enumerate(names) if n not in key]
    kidx = [names.index(k) for k in key]
    best = {}
    for r in rows:
        k = tuple(r[i] for i in kidx)
        order = tuple((0,) if r[i] is None else (1, r[i]) for i in others)
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    return {k: r for k, (_, r) in best.items()}


@pytest.mark.parametrize("name", ["Posts", "Users", "Comments", "Votes", "Badges", "Tags", "PostLinks", "PostHistory"])
def test_store_load_matches_brute_force(spark, dump_case, name):
    root, (raw, _) = dump_case
    e = entity(name)
    names = e.typed_schema().names
    types = [t for _, t in e.columns]
    batch = [tuple(_cast(v, t) for v, t in zip(r[:-1], types)) + (r[-1],) for r in raw.get(name, [])]
    batch = [r for r in batch if all(r[names.index(k)] is not None for k in e.key)]
    stored = duckdb.sql(f"SELECT {', '.join(names)} FROM '{root}/{name.lower()}.parquet'").fetchall()
    merged = _greatest(stored, names, e.key)
    merged.update(_greatest(batch, names, e.key))
    got = getattr(jobs, f"load_{name.lower()}_store")(spark, root).select(*names).collect()
    assert sorted(map(tuple, got), key=_typed_key) == sorted(merged.values(), key=_typed_key)


def _shown(value):
    """A value as the change log writes it."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return str(value).lower()
    text = str(value)
    return text.rstrip("0") if "." in text else text


def test_change_log_matches_brute_force(spark, dump_case):
    root, (raw, _) = dump_case
    expected = []
    for e in ENTITIES.values():
        names, table = e.typed_schema().names, e.name.lower()
        types = [t for _, t in e.columns]
        batch = [tuple(_cast(v, t) for v, t in zip(r[:-1], types)) + (r[-1],) for r in raw.get(e.name, [])]
        batch = _greatest([r for r in batch if all(r[names.index(k)] is not None for k in e.key)], names, e.key)
        stored = _greatest(duckdb.sql(f"SELECT {', '.join(names)} FROM '{root}/{table}.parquet'").fetchall(), names, e.key)
        for key, row in batch.items():
            new = dict(zip(names, row))
            start = (table, new["sites"], new["id"], _shown(new[e.key[2]]) if len(e.key) > 2 else "")
            if key not in stored:
                expected.append((*start, "new", "", None, None))
            else:
                old = dict(zip(names, stored[key]))
                expected += [(*start, "changed", c, _shown(old[c]), _shown(new[c])) for c in names if old[c] != new[c]]
    got = [tuple(r) for r in jobs.dump_change_log(spark, root).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and {r[4] for r in got} == {"new", "changed"}
