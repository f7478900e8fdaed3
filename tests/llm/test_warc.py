import gzip
import hashlib
from collections import defaultdict
from pathlib import Path

from wardline.llm.warc import RecordReader, read_archives, write_archives

ODD_PAYLOADS = [None, "", "\n", "\r\n\r\n", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "no end", "é漢🙂" * 50, "\r", "\n\r\n" * 40,
                "x" * 1000, "y\n" * 700, "z" * 5000]


def pages(spark, payloads, parts=3):
    rows = [(i, f"http://host/a b\n{i}" if i % 3 else None, html) for i, html in enumerate(payloads)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts)


def test_round_trip_with_revisits_and_chunks(spark, tmp_path):
    payloads = ODD_PAYLOADS * 3 + ["only once" * 200]
    for chunk_chars in (7, 100, 1 << 18):
        path = str(tmp_path / f"warc-{chunk_chars}")
        write_archives(pages(spark, payloads), path, chunk_chars=chunk_chars)
        found = defaultdict(list)
        for row in read_archives(spark, path).collect():
            found[row.page_id].append(row)
        largest = {p: i for i, p in enumerate(payloads)}
        for page_id, html in enumerate(payloads):
            body, chunks = (html or "").encode(), sorted(found[page_id], key=lambda r: r.chunk)
            assert [c.chunk for c in chunks] == list(range(len(chunks)))
            assert [c.last for c in chunks] == [False] * (len(chunks) - 1) + [True]
            assert (chunks[-1].payload_bytes, chunks[-1].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
            if len(body) >= 1000 and largest[html] != page_id:
                assert (chunks[-1].record_type, chunks[-1].refers_to) == ("revisit", largest[html])
            else:
                assert (chunks[-1].record_type, chunks[-1].refers_to) == ("response", None)
                assert b"".join(c.payload for c in chunks) == body
                assert len(chunks) == max(1, -(-len(html or "") // chunk_chars))


def test_file_is_a_sequence_of_records_with_true_lengths(spark, tmp_path):
    write_archives(pages(spark, ODD_PAYLOADS, 1), str(tmp_path / "warc"), chunk_chars=100)
    text = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "warc").glob("*.gz"))
    count = 0
    while text:
        head, _, text = text.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: ")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert text[length:length + 4] == b"\r\n\r\n"
        text, count = text[length + 4:], count + 1
    assert count > len(ODD_PAYLOADS)


def test_null_and_repeated_ids_empty_table_and_clashing_columns(spark, tmp_path):
    same = "a" * 2000
    table = spark.createDataFrame([(None, None, same), (2, "u", same), (2, "u", same), (1, "u", same), (1, "u", same), (1, "v", "b")],
                                  "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS original")
    write_archives(table, str(tmp_path / "a"))
    rows = read_archives(spark, str(tmp_path / "a")).filter("last").collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in rows) == [
        (0, "response", 0, 2000), (1, "response", 0, 1), (1, "revisit", 2, 2000), (1, "revisit", 2, 2000),
        (2, "response", 0, 2000), (2, "response", 0, 2000)]
    write_archives(table.limit(0), str(tmp_path / "b"))
    assert read_archives(spark, str(tmp_path / "b")).count() == 0


def test_reader_skips_what_lies_between_records():
    assert RecordReader().feed(b"\r") is None
