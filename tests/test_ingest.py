"""Landed zipped CSV: selection by manifest, exact parsing, and stream equals batch."""

from __future__ import annotations

import io
import zipfile
from collections import Counter

from regstack.plans import jobs
from regstack.plans.loads import ingest_archives
from regstack.sources import landing


def zipped(text: str, encoding: str = "ISO-8859-1") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("K3241.K03200Y0.D40810.ESTABELE", text.encode(encoding))
    return buf.getvalue()


def test_parse_archive_dialect():
    # Made-up records: quotes inside fields, separators inside quotes, empty fields, a newline inside a field.
    text = '"00000001";"0001";"Café ""Bom"" Preço";"";"a;b"\n"00000002";"0002";"two\nlines";"x"\n'
    got = list(landing.parse_archive(io.BytesIO(zipped(text))))
    assert got == [
        ["00000001", "0001", 'Café "Bom" Preço', None, "a;b"],
        ["00000002", "0002", "two\nlines", "x"],
    ]


def test_only_newlines_end_records():
    text = '"a";x\ry;"b\r"\r\n"c";"d\r\ne";"f\rg"\n"h"\r\r\n\n"i"'
    got = list(landing.parse_archive(io.BytesIO(zipped(text))))
    assert got == [["a", "x\ry", "b\r"], ["c", "d\r\ne", "f\rg"], ["h\r"], ["i"]]


def test_file_names():
    assert landing.split_file_name("Estabelecimentos3.zip") == ("Estabelecimentos", "3")
    assert landing.split_file_name("Cnaes.zip") == ("Cnaes", None)


def test_ingest_skips_inactive_and_round_trips(spark, scratch):
    text = '"1";"a"\n"2";""\n'
    archives = spark.createDataFrame(
        [
            ("l/2024-10/Cnaes/000.zip", "2024-10", "Cnaes.zip", 10, None, zipped(text)),
            ("l/2024-10/Paises/000.zip", "2024-10", "Paises.zip", 10, None, zipped(text)),
            ("l/2024-10/Empresas1/000.zip", "2024-10", "Empresas1.zip", 10, None, zipped(text)),
            ("l/2024-10/Empresas1/001.zip", "2024-10", "Empresas1.zip", 10, None, zipped(text)),
        ],
        "path string, reference string, file_name string, length bigint, modification_time timestamp, content binary",
    )
    manifest = spark.createDataFrame(
        [("2024-10/Cnaes.zip", "2024-10", "Cnaes.zip", "active", None),
         ("2024-10/Paises.zip", "2024-10", "Paises.zip", "inactive", None),
         ("2024-10/Empresas1.zip", "2024-10", "Empresas1.zip", "active", None)],
        "file_path string, reference string, file_name string, status string, listed_at timestamp",
    )
    out = ingest_archives(spark, archives, manifest, scratch)
    got = Counter((r.entity, r.reference, r.file_num, r.Prop_0, r.Prop_1, r.Prop_2) for r in out.collect())
    assert got == Counter({
        ("Cnaes", "2024-10", None, "1", "a", None): 1,
        ("Cnaes", "2024-10", None, "2", None, None): 1,
        ("Empresas", "2024-10", "1", "1", "a", None): 2,
        ("Empresas", "2024-10", "1", "2", None, None): 2,
    })
    before = sum(got.values())
    again = ingest_archives(spark, archives, manifest, scratch)
    assert again.count() == before


def test_contents_of_archives_are_parsed_from_pieces(spark, monkeypatch):
    monkeypatch.setattr(landing, "PIECE_BYTES", 50)
    contents = [zipped("1;2\n" * n) for n in (1, 40)]  # made-up archives
    archives = spark.createDataFrame(
        [(str(i), "2024-06", f"Cnaes{i}.zip", bytearray(c)) for i, c in enumerate(contents)],
        "path string, reference string, file_name string, content binary",
    )
    sizes = landing._in_pieces(archives).selectExpr("max(length(content))", "count(*)").first()
    assert tuple(sizes) == (50, sum(len(c) // 50 + 1 for c in contents))
    found = landing.parse_archives(archives, spread=1).groupBy("file_num", "Prop_0", "Prop_1").count().collect()
    assert sorted(map(tuple, found)) == [("0", "1", "2", 1), ("1", "1", "2", 40)]


def test_stream_equals_batch(spark, sf001):
    def bag(df):
        return Counter(tuple(r) for r in df.collect())

    assert bag(jobs.stream_landing_to_bronze(spark, sf001)) == bag(jobs.ingest_landing_archives(spark, sf001))


def test_stream_counts_equal_batch(spark, sf001):
    from pyspark.sql import functions as F

    from regstack.plans.registry import Registry

    batch = Registry(spark, sf001).establishments.groupBy("reference", "uf", "codigo_situacao_cadastral").agg(
        F.count(F.lit(1)).alias("establishments")
    )
    assert Counter(map(tuple, jobs.stream_status_counts(spark, sf001).collect())) == Counter(map(tuple, batch.collect()))


def test_archives_stream_from_a_table_that_is_a_folder(spark, small):
    streamed, batch = jobs.stream_landing_to_bronze(spark, small), jobs.ingest_landing_archives(spark, small)
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))


def test_counts_stream_from_a_table_that_is_a_folder(spark, small):
    assert sorted(map(tuple, jobs.stream_status_counts(spark, small).collect())) == [("2024-05", "SP", "02", 2), ("2024-06", "SP", "02", 3)]


def test_landed_month_matches_its_bronze_shape(spark, sf001):
    ingested = jobs.ingest_landing_archives(spark, sf001)
    est = ingested.where("entity = 'Estabelecimentos'")
    assert est.select("file_num").distinct().count() == 9  # one shard is inactive in the manifest
    assert est.where("Prop_0 is null").count() == 0


def test_stream_survives_restarts_and_replayed_batches(spark, sf001, scratch):
    import os

    from pyspark.sql import functions as F

    from regstack.plans.registry import Registry
    from regstack.streaming.landing_stream import landing_to_bronze_stream, read_stream_output

    b = Registry(spark, sf001).bronze
    landing_rows = b.landing()
    paths = sorted(r.path for r in landing_rows.select("path").collect())
    thirds = [paths[: len(paths) // 3], paths[len(paths) // 3 : 2 * len(paths) // 3], paths[2 * len(paths) // 3 :]]
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        landing_to_bronze_stream(spark, source, b.manifest(), out, ckpt).awaitTermination()

    for i, part in enumerate(thirds):
        landing_rows.where(F.col("path").isin(part)).coalesce(1).write.parquet(f"{source}/part={i}")
        run()
        if i == 1:
            # Forget that the newest batch committed, as if the query died right after writing it:
            # the restart replays that batch id with the same archives.
            commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
            os.remove(f"{ckpt}/commits/{commits[-1]}")
            crc = f"{ckpt}/commits/.{commits[-1]}.crc"
            if os.path.exists(crc):
                os.remove(crc)
            run()
    run()

    def bag(df):
        return Counter(tuple(r) for r in df.collect())

    assert bag(read_stream_output(spark, out)) == bag(jobs.ingest_landing_archives(spark, sf001))
