import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rosterlens.llm.line_dedup import deduplicate_lines
from rosterlens.llm.line_signatures import (
    intersection_and_union_sizes,
    shingle_hashes,
    minhash_signatures,
)
from rosterlens.llm.similarity_sketch import band_keys, bands_needed
from tests.llm import made_up
from tests.llm.made_up import (
    make_edge_case_rows,
    replace_random_words,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def shingles(utf16_bytes):
    return {utf16_bytes[i : i + 16] for i in range(0, max(len(utf16_bytes) - 15, 1), 2)}


def brute_force(rows):
    locations = {}
    for doc_id, text in {row[:2] for row in rows}:
        for line_index, line in enumerate((text or "").split("\n")):
            if line := line.strip(" \t\r"):
                locations.setdefault(line, []).append(
                    (doc_id is None, doc_id, text, line_index)
                )
    sets = {line: shingles(line.encode("utf-16-be")) for line in locations}
    edges = [
        (left, right)
        for left, right in combinations(locations, 2)
        if 9 * len(sets[left] & sets[right]) >= 4 * (len(sets[left]) + len(sets[right]))
    ]
    groups = set(made_up.components(list(locations), edges).values())
    duplicates = [
        sorted(loc for line in group for loc in locations[line])[1:] for group in groups
    ]
    duplicate_keys = {loc[1:] for group in duplicates for loc in group}
    for doc_id, text, *_ in rows:
        lines = [] if text is None else text.split("\n")
        removed = [i for i in range(len(lines)) if (doc_id, text, i) in duplicate_keys]
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, text and deduplicated, len(lines), removed


def test_line_deduplication_matches_brute_force(spark):
    footer = generate_text("footer", 60)
    chain = [generate_text("chain", 70)]
    for step in range(7):
        chain.append(replace_random_words(chain[-1], step, 1))
    rows = [
        (
            doc,
            f"{generate_text(doc, 12)}\n\n{replace_random_words(footer, doc, doc % 2)}\nMenu",
        )
        for doc in range(30)
    ]
    rows += [
        (40, "\n".join(chain)),
        (41, " Menu\r\n\t\nmenu\n"),
        (42, replace_random_words(footer, 0, 25)),
    ]
    rows += [
        (43, f"{'-' * 20}\n{'-' * 900}\n{'😀é' * 30}\n{'😀é' * 31}"),
        (None, "Menu\nlast"),
    ]
    rows += make_edge_case_rows()
    actual = deduplicate_lines(with_conflicting_columns(table(spark, rows))).collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows))
    removed = {row["doc_id"]: row["removed_lines"] for row in actual}
    assert [removed[doc] for doc in (0, 1, 41, 42, 43)] == [[], [2, 3], [0], [], [1, 3]]
    assert removed[40] == list(range(1, 8))


@pytest.mark.parametrize("chars", [1, 3, 8, 13])
def test_minhash_signatures_match_brute_force(chars):
    lines = [generate_text(size, 200)[:size] for size in range(1, 700, 3)]
    for line, signature in zip(
        lines, minhash_signatures([line.encode() for line in lines], chars, 108)
    ):
        ngrams = list(
            {line[i : i + chars].encode() for i in range(max(len(line) - chars, 0) + 1)}
        )
        hashes = sorted(set(shingle_hashes(ngrams, chars)[0].tolist()), reverse=True)
        min_by_bin = {(value >> 32) * 108 >> 32: value for value in hashes}
        assert len(hashes) == len(ngrams) and set(signature.tolist()) == set(
            min_by_bin.values()
        )
        assert signature[list(min_by_bin)].tolist() == list(min_by_bin.values())


def test_intersection_and_union_sizes_match_set_operations():
    rng = random.Random(1)
    lines = [
        "".join(rng.choices("aé😀", [9, 1, 1], k=rng.randrange(1, 90)))
        for _ in range(200)
    ]
    sets = [shingles(line.encode("utf-16-be")) for line in lines]
    encoded = [line.encode() for line in lines]
    expected = [
        (len(left & right), len(left | right)) for left, right in zip(sets, sets[100:])
    ]
    assert (
        list(zip(*intersection_and_union_sizes(encoded[:100], encoded[100:], 8)))
        == expected
    )


def test_all_pairs_at_threshold_share_an_lsh_band():
    lines = []
    for pair in range(1500):
        # The first and last 90% of a line's shingles overlap by 80%, giving a Jaccard index of 0.8.
        line = generate_text(pair, 90).replace(" ", "_")
        offset = (1, 5, 40)[pair % 3]
        lines += [
            line[: 9 * offset + 7].encode(),
            line[offset : 10 * offset + 7].encode(),
        ]
    bands = bands_needed(0.8, 4, 1e-6)
    keys = band_keys(minhash_signatures(lines, 8, 4 * bands), 4)
    assert {len(np.unique(line_keys)) for line_keys in keys} == {bands}
    matches = keys[0::2] == keys[1::2]
    assert matches.any(axis=1).all() and matches.mean() == pytest.approx(
        0.8**4, abs=0.02
    )


def test_removes_single_duplicate_at_threshold_regardless_of_length(spark):
    rows = []
    alphabet = [chr(code) for code in range(0x4E00, 0x5E00)]
    for pair in range(1500):
        # The synthetic lines repeat no characters, so each pair has a Jaccard index of exactly 0.8.
        offset = (1, 2, 10, 80)[pair % 4]
        line = "".join(random.Random(pair).sample(alphabet, 5 * offset + 7))
        rows.append((pair, f"{line}\n{line[offset:]}"))
    actual = deduplicate_lines(table(spark, rows)).collect()
    assert sum(row["removed_lines"] == [1] for row in actual) == 1500


def test_query_plans_contain_no_python_udfs(spark, monkeypatch, capsys):
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or get_writer(df))
    )
    footer = generate_text("footer", 60)
    rows = [
        (doc, f"{generate_text(doc, 12)}\n{replace_random_words(footer, doc, doc % 9)}")
        for doc in range(40)
    ]
    result = deduplicate_lines(table(spark, rows))
    result.explain()
    plans = capsys.readouterr().out
    assert "bit_xor" in plans and not re.findall(
        r"\w*(?:Python|Pandas|InArrow)\w*", plans
    )
    assert result.where("doc_id = 9").first()["removed_lines"] == [1]


def test_preserves_invalid_utf8_bytes(spark):
    # This synthetic text is intentionally invalid UTF-8.
    text = b"caf\xe9 \xc3\xa9\n\nMenu\n Menu\r\nend\xff"
    documents = spark.range(1).select(
        col("id").alias("doc_id"), lit(text).alias("text")
    )
    result = deduplicate_lines(documents.withColumn("text", col("text").cast("string")))
    row = result.select(col("text").cast("binary"), "n_lines", "removed_lines").first()
    assert tuple(row) == (text.replace(b" Menu\r\n", b""), 5, [3])
