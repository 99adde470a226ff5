"""Tests that interdependent merge requests are validated correctly without one pass per link."""

import pytest

from tests.support.tables import sorted_tuples
from tillworks.operators import duplicates


@pytest.mark.parametrize(
    "options", [{}, {"chunk_rows": 70}], ids=["whole", "in chunks"]
)
def test_chained_conflicting_merges_are_validated_in_one_pass(
    warehouse_of, monkeypatch, options
):
    pairs = [(source, source - offset) for source in range(3, 40) for offset in (1, 2)]
    merged_ids, accepted = set(), []
    for request_id, (source, target) in enumerate(pairs, 1):
        if target not in merged_ids:
            merged_ids.add(source)
            accepted.append((request_id,))

    warehouse = warehouse_of(
        customers=[{"customer_no": f"K{number}"} for number in range(1, 40)],
        merge_requests=[
            {"source_id": source, "target_id": target} for source, target in pairs
        ],
    )
    calls = []
    original_follow_links = duplicates.follow_links

    def follow_links_once(links_df):
        calls.append(links_df)
        assert len(calls) == 1
        return original_follow_links(links_df)

    monkeypatch.setattr(duplicates, "follow_links", follow_links_once)
    validated_df = duplicates.validate_merges(
        *warehouse.read_all("merge_requests", "customers"), **options
    )
    assert (
        sorted_tuples(validated_df.where("reject_reason IS NULL"), "request_id")
        == accepted
    )
