"""Shards are even, places have no gaps, and a rebalance moves few records."""

from lotwise.llm.slot_sharding import edit_slot_map, place_in_shards, save_slot_map, sized


def test_even_shards_and_few_moves(documents, tmp_path):
    rows = [(k, "x" * (k * 37 % 900)) for k in range(3000)] + [(5, "é"), (5, "é"), (None, None), (None, "same"), (7, None)]
    records = sized(documents(rows), slots=256).cache()
    first = save_slot_map(edit_slot_map(records, 4, slots=256), str(tmp_path))
    placed = place_in_shards(records, first).collect()
    assert len(placed) == len(rows)
    assert {(r.doc_id, r.size) for r in placed} == {(i, len((t or "").encode()) + 1) for i, t in rows}
    loads, places = {}, {}
    for r in placed:
        loads[r.shard] = loads.get(r.shard, 0) + r.size
        places.setdefault(r.shard, []).append(r.slot)
    assert set(loads) == set(range(4)) and max(loads.values()) - min(loads.values()) < 1500
    assert all(sorted(x) == list(range(len(x))) for x in places.values())

    grown = save_slot_map(edit_slot_map(records, 5, slots=256, current=first), str(tmp_path)).collect()
    old = {r.virtual_slot: r.shard for r in first.collect()}
    assert {r.version for r in grown} == {2} and {r.virtual_slot for r in grown} == set(range(256))
    loads = [sum(r.bytes for r in grown if r.shard == s) for s in range(5)]
    assert max(loads) - min(loads) < 10_000
    moved = sum(r.bytes for r in grown if old[r.virtual_slot] != r.shard)
    assert moved < 0.25 * sum(loads)


def test_no_documents(documents):
    records = sized(documents([]), slots=16)
    assert place_in_shards(records, edit_slot_map(records, 4, slots=16)).collect() == []
