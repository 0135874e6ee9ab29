import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlens.llm.bloom import BloomFilter
from rosterlens.llm.decontamination import find_contamination
from rosterlens.llm.text_arrays import mix64
from rosterlens.llm.tiling import greedy_tiles
from tests.llm.made_up import (
    make_edge_case_rows,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = pa.struct([("item_id", pa.int64()), ("text", pa.string())])
TOKENS = st.lists(st.integers(0, 2), max_size=25)


def reference_tiles(item, document, min_length):
    item = list(item)
    document = list(document)
    tiles = []
    for length in range(min(len(item), len(document)), min_length - 1, -1):
        for item_start in range(len(item) - length + 1):
            for doc_start in range(len(document) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == document[doc_start : doc_start + length]
                ):
                    item[item_start : item_start + length] = [
                        "used in the item"
                    ] * length
                    document[doc_start : doc_start + length] = [
                        "used in the document"
                    ] * length
                    tiles.append((item_start, doc_start, length))
    return tiles


@settings(deadline=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, document, min_length):
    token_hashes = [mix64(np.array(tokens, np.int64)) for tokens in (item, document)]
    assert greedy_tiles(*token_hashes, min_length) == reference_tiles(
        item, document, min_length
    )


def test_flags_only_contaminated_documents_regardless_of_passage_order(
    spark, nothing_fits_in_memory
):
    item_words = generate_text("item", 40).split()
    prefix = generate_text("opening", 12)
    thirds = [
        " ".join(item_words[:13]),
        " ".join(item_words[13:27]),
        " ".join(item_words[27:]),
    ]
    items = [
        (1, " ".join(item_words)),
        (2, " ".join(item_words)),
        (3, "too short"),
        (4, None),
        (5, ""),
    ]
    items += [(10 + i, f"{prefix} {generate_text(i, 20)}") for i in range(20)]
    items += [(40, f"{prefix} and so"), (None, generate_text("repeated row", 60))]
    expected_by_document = {
        (
            1,
            f"{generate_text('a', 50)} {' '.join(item_words)} {generate_text('b', 50)}",
        ): [(1, 1.0)],
        (2, f"{thirds[2]} filler {thirds[0]} filler {thirds[1]}"): [(1, 1.0)],
        (3, "“" + ",\n".join(item_words).upper() + "”"): [(1, 1.0)],
        (4, " ".join(item_words[:20])): [(1, 0.5)],
        (5, " ".join(item_words[:19])): [],
        (6, f"{thirds[0]} filler " * 5): [],
        (7, " ".join(reversed(item_words))): [],
        (8, prefix): [(40, 12 / 14)],
        (9, f"{generate_text(3, 20)} {prefix}"): [(13, 1.0), (40, 12 / 14)],
        (10, f"{generate_text('long', 30_000)} {' '.join(item_words)}"): [(1, 1.0)],
        (11, "too short"): [],
    }
    documents_df = with_conflicting_columns(
        table(spark, [*expected_by_document, *make_edge_case_rows()])
    )
    results = find_contamination(
        documents_df, with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    ).collect()

    expected = [
        (doc_id, matches) for (doc_id, _), matches in expected_by_document.items()
    ]
    expected += [
        (row[0], [(None, 1.0)] if row[0] == 9004 else [])
        for row in make_edge_case_rows()
    ]
    matches = [
        (row["doc_id"], [match[:2] for match in row["matches"]]) for row in results
    ]
    assert sort_rows(matches) == sort_rows(expected)
    assert all(
        row.contaminated == bool(row.matches) == (row.coverage > 0) for row in results
    )
    reordered_tiles = next(row for row in results if row["doc_id"] == 2)["matches"][0][
        "tiles"
    ]
    assert sorted(map(tuple, reordered_tiles)) == [
        (0, 14, 13),
        (13, 28, 14),
        (27, 0, 13),
    ]


def test_empty_benchmark_produces_no_contamination(spark):
    result_df = find_contamination(
        table(spark, [(1, generate_text(1, 30))]), table(spark, [], ITEMS_SCHEMA)
    )
    assert [row[:4] for row in result_df.collect()] == [(1, False, 0.0, [])]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(100_000)).view(np.int64)
    members_df = spark.createDataFrame(pa.table({"seed": hashes[:5000]}))
    hit_indices = BloomFilter.of(members_df, "seed").possible_members(hashes)
    assert hit_indices[:5000].tolist() == list(range(5000))
    assert len(hit_indices) < 5010
