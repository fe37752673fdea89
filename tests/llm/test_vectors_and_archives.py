"""Clusters, whitening and web archives against plain versions, on rows the tests build."""

import hashlib
import io
import math
import random
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import archives, centroids, whitening
from tillroll.llm.zip_reader import members, read_range

SCHEMA = "vec_id long, embedding array<float>, cluster string, whitened int"


@pytest.fixture
def vectors(spark):
    """Vectors of four components in three clouds with odd ones among them, and the usable ones as whole numbers."""
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 3, 0.2) for _ in range(4)]) for i in range(200)]
    rows += [(200 + i, [0.5, -0.25, 1.0, 0.0]) for i in range(150)]
    rows += [(7, rows[7][1]), (400, None), (401, []), (402, [1.0]), (403, [1.0, None, 0.0, 0.0])]
    rows += [(404, [math.nan] * 4), (405, [math.inf, 0.0, 0.0, 0.0]), (406, [1e30, 0.0, 0.0, 0.0])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    usable = [(i, [math.floor(64 * float(np.float32(c))) for c in v]) for i, v in rows if i < 400]
    return df.repartition(5), usable


def slow_clusters(usable, count, rounds):
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in usable)
    middles = [v for _, v in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), k) for k, m in enumerate(middles))

    for _ in range(rounds):
        homes = [nearest(v)[1] for _, v in usable]
        for k in range(len(middles)):
            own = [v for (_, v), home in zip(usable, homes, strict=True) if home == k]
            if own:
                middles[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0], middles[nearest(v)[1]]) for i, v in usable)


@pytest.mark.parametrize("count", [1, 5, 40, 1000])
def test_clusters_equal_a_full_search(vectors, count):
    df, usable = vectors
    found = centroids.cluster(df, count=count, rounds=2, dims=4).collect()
    expected = slow_clusters(usable, count, 2)
    assert sorted((r["vec_id"], r["cluster"], r["distance"], r["centroid"]) for r in found) == expected
    for row in found:
        assert row["inertia"] == sum(e[2] for e in expected)
        assert row["cluster_inertia"] == sum(e[2] for e in expected if e[1] == row["cluster"])


def test_nearest_centroid_with_ties_and_wide_spreads():
    rng = np.random.default_rng(5)
    for size in (1, 3, 60):
        middles = rng.integers(-3, 4, (size, 6)) * rng.integers(1, 900, (size, 1))
        rows = np.concatenate([rng.integers(-2000, 2000, (300, 6)), middles, rng.integers(-3, 4, (300, 6))])
        gaps = ((rows[:, None] - middles[None]) ** 2).sum(2)
        number, distance = centroids.CentroidSearch(middles).nearest(rows)
        assert (number == gaps.argmin(1)).all()
        assert (distance == gaps.min(1)).all()


def test_no_vectors_give_no_clusters_and_no_components(spark):
    none = spark.createDataFrame([(1, None, "x", 1)], SCHEMA)
    assert centroids.cluster(none, dims=4).collect() == []
    assert whitening.whiten(none).collect() == []


@pytest.mark.parametrize("repeats_count", [True, False])
def test_whitened_vectors_equal_a_direct_computation(vectors, repeats_count):
    df, usable = vectors
    found = sorted(whitening.whiten(df, components=3, repeats_count=repeats_count).collect())
    fit = [v for _, v in usable] if repeats_count else list({tuple(v) for _, v in usable})
    x, n = np.array(fit), len(fit)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    signs = None
    assert len(found) == len(usable)
    for row, (i, v) in zip(found, sorted(usable), strict=True):
        plain = (np.array(v) - x.mean(0)) @ axes[:, :3] / np.sqrt(values[:3])
        signs = np.sign(plain * row["whitened"]) if signs is None else signs
        assert (row["vec_id"], row["n"]) == (i, n)
        assert row["deviation"] == sum((n * c - int(s)) ** 2 for c, s in zip(v, x.sum(0), strict=True))
        assert np.allclose(row["whitened"], plain * signs)
        assert np.allclose(row["explained"], values[:3] / values.sum())
        assert row["identity_error"] < 1e-9


def test_components_without_variance_are_null(spark):
    flat = spark.createDataFrame([(i, [float(i), float(2 * i), 1.0]) for i in range(9)], "vec_id long, embedding array<float>")
    rows = whitening.whiten(flat).collect()
    assert all(r["whitened"][0] is not None and r["whitened"][1:] == [None, None] for r in rows)
    same = whitening.whiten(flat.withColumn("embedding", F.array(F.lit(1.0), F.lit(2.0)))).collect()
    assert [(r["whitened"], r["explained"], r["deviation"]) for r in same] == [([None] * 2, [None] * 2, 0)] * 9


PAGES = "page_id long, url string, html string, payload string, digest int"


@pytest.fixture
def pages(spark):
    long = "<p>ünï \U0001f600</p>\r\n\r\n" * 40_000
    rows = [(i, f"https://a.example/{i % 5} ä\n", f"<p>{i // 3}</p>") for i in range(60)]
    rows += [(100 + i, "http://b.example/", "the same page") for i in range(90)]
    rows += [(200, None, long), (201, "no scheme", long), (202, "", ""), (203, "x://", None), (5, rows[5][1], rows[5][2]), (None, "x://y", "no key")]
    return rows, spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES).repartition(4)


def test_archived_pages_come_back_whole(spark, pages, tmp_path, monkeypatch):
    rows, df = pages
    monkeypatch.setattr(archives, "PACKAGE_BYTES", 1_500)
    archives.write_packages(df, f"file://{tmp_path}/new", least_bytes=0)
    found = archives.read_packages(spark, f"file://{tmp_path}/new").collect()
    expected = []
    for key, _, html in rows:
        data = (html or "").encode()
        last = max((k for k, _, h in rows if (h or "") == (html or "") and k is not None), default=None)
        response = key == last
        payload = data if response else None
        expected.append((None if key is None else str(key), archives.base32_sha1(data), len(data), None if response else str(last), payload))
    got = [(r["page"], r["digest"], r["payload_bytes"], r["refers_to"], None if r["payload"] is None else bytes(r["payload"])) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r["record_type"] for r in found if r["refers_to"]} == {"revisit"}


def test_short_payloads_are_not_merged_and_an_index_leads_to_single_records(spark, pages, tmp_path):
    rows, df = pages
    archives.write_packages(df, f"{tmp_path}/new", least_bytes=14)
    finished = spark.read.parquet(f"{tmp_path}/new/finished")
    index = archives.read_index(finished)
    assert index.where("record_type = 'revisit'").count() == 1
    wanted = archives.read_records(index.where("url = 'http://b.example/'")).collect()
    assert [bytes(r["payload"]) for r in wanted] == [b"the same page"] * 90


def test_an_empty_table_gives_an_empty_archive(spark, pages, tmp_path):
    archives.write_packages(pages[1].limit(0), f"{tmp_path}/new")
    assert archives.read_packages(spark, f"{tmp_path}/new").collect() == []


@pytest.mark.parametrize("many", [3, 66_000])
def test_members_are_found_in_small_and_zip64_archives(many):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.comment = b"a comment with PK\x05\x06 in it, and more text after that"
        package.writestr("other.txt", "packed" * 50, zipfile.ZIP_DEFLATED)
        for i in range(many):
            with package.open(f"archive/{i}", "w", force_zip64=i % 2 == 0) as member:
                member.write(b"%d!" % i)
    found = members(file, len(file.getvalue()), ("archive/",))
    assert [read_range(file, m.start, m.size) for m in found] == [b"%d!" % i for i in range(many)]
    with pytest.raises(ValueError, match="compressed"):
        members(file, len(file.getvalue()), ("other",))
    with pytest.raises(ValueError, match="end record"):
        members(io.BytesIO(b"not an archive" * 9), 126, ())
