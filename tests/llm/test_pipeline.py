"""The corpus pipeline as a whole, on a small table of documents."""

import corpus_pipeline
from seatrack.plans.common import load


def test_pipeline_packs_kept_documents(spark, sf_tiny):
    documents = {r.doc_id for r in load(spark, sf_tiny, "documents").select("doc_id").collect()}
    pieces = corpus_pipeline.run(spark, sf_tiny).collect()
    assert pieces and {r.doc_id for r in pieces} < documents
    sequences: dict = {}
    for r in pieces:
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert ends[:-1] == [offset for offset, _ in sorted(places)] and ends[-1] <= 2048
