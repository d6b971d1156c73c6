"""Split an XML file into chunks of complete elements for parallel parsing, regardless of its formatting.

A `<` always starts markup, except inside a comment, CDATA section or processing instruction. Outside those, the start
tag of any child of the root is a valid chunk boundary. A file split's initial lexer *mode* is unknown, so each split is
scanned in all four modes; the driver then resolves the actual mode from one summary row per split.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, max_by, struct

from waymesh.functions.ragged import run_starts
from waymesh.sources.scratch import stage

# Opening and closing delimiters for each lexer mode except mode 0, which is ordinary markup.
_NON_ELEMENT_DELIMITERS = (b"<!--", b"-->"), (b"<![CDATA[", b"]]>"), (b"<?", b"?>")
_OPENER = re.compile(
    b"|".join(b"(%s)" % re.escape(opener) for opener, _ in _NON_ELEMENT_DELIMITERS)
)
_MODES = range(len(_NON_ELEMENT_DELIMITERS) + 1)
_FIRST_CHUNK = -1
_PIECE_SCHEMA = (
    "split BIGINT, place BIGINT, text BINARY, chunks ARRAY<BIGINT>, modes ARRAY<BIGINT>"
)


def xml_chunks(spark: SparkSession, path: str, child_tags: Sequence[str]) -> DataFrame:
    """Read an XML file as binary `text` chunks, with a sort key (`place`) and `is_first` and `is_last` flags.

    Every chunk but the first begins with a start tag from `child_tags`. A chunk holds about one Arrow batch of tags,
    unless a single element is larger. An empty file produces no chunks.
    """
    tags_df = spark.read.text(path, lineSep="<")
    if len(tags_df.inputFiles()) != 1:
        raise ValueError(f"{path} is not one file")
    tags_df = tags_df.selectExpr(
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "binary(value) AS value",
    )
    fragments = stage(
        tags_df.mapInArrow(
            partial(_pieces, rf"^(?:{'|'.join(child_tags)})[\s/>]"), _PIECE_SCHEMA
        )
    )

    mode, chunk_id, start_states = 0, _FIRST_CHUNK, []
    for split, end in sorted(
        fragments.groupBy("split")
        .agg(max_by(struct("chunks", "modes"), "place"))
        .collect()
    ):
        start_states.append((split, mode, chunk_id))
        mode, chunk_id = end.modes[mode], (
            chunk_id if end.chunks[mode] is None else end.chunks[mode]
        )
    start_states_df = broadcast(
        spark.createDataFrame(start_states, "split BIGINT, mode INT, carried BIGINT")
    )
    chunk_groups = fragments.join(start_states_df, "split").groupBy(
        expr("coalesce(chunks[mode], carried) AS chunk")
    )
    text = "binary(array_join(sort_array(collect_list(struct(split, place, string(text) AS text))).text, '')) AS text"
    return chunk_groups.agg(
        expr("min(struct(split, place)) AS place"), expr(text)
    ).selectExpr(
        "place",
        "text",
        f"chunk = {_FIRST_CHUNK} AS is_first",
        f"chunk = {chunk_id} AS is_last",
    )


def _mode_after(text: bytes, mode: int) -> int:
    pos = 0
    while True:
        if mode and (pos := text.find(_NON_ELEMENT_DELIMITERS[mode - 1][1], pos)) < 0:
            return mode
        if not (match := _OPENER.search(text, pos)):
            return 0
        mode, pos = match.lastindex, match.end()


def _pieces(child: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate tags into fragments, breaking before the first tag in each batch that matches the `child` regex.

    For each possible initial mode of its split, a fragment records its ending mode and its chunk ID. The chunk ID is
    the `place` of the most recent valid boundary, or null if the split has had none yet.
    """
    split = None
    for batch in batches:
        for start, stop in pairwise(
            [*run_starts(batch["split"].to_numpy()), len(batch)]
        ):
            first_child = pc.index(
                pc.match_substring_regex(batch["value"][start:stop], child), True
            ).as_py()
            boundary = stop if first_child < 0 else start + first_child
            for tags, is_boundary in (
                (batch[start:boundary], False),
                (batch[boundary:stop], True),
            ):
                if not len(tags):
                    continue
                text, pos = (
                    b"<" + b"<".join(tags["value"].to_numpy(zero_copy_only=False)),
                    tags["place"][0].as_py(),
                )
                if split != (split := tags["split"][0].as_py()):
                    text, modes, chunk_ids = (
                        text[split == 0 :],
                        list(_MODES),
                        [None] * len(_MODES),
                    )
                chunk_ids = [
                    pos if is_boundary and not mode else chunk_id
                    for mode, chunk_id in zip(modes, chunk_ids)
                ]
                modes = [_mode_after(text, mode) for mode in modes]
                arrays = (
                    pa.array([values], pa.list_(pa.int64()))
                    for values in (chunk_ids, modes)
                )
                yield pa.record_batch(
                    [[split], [pos], [text], *arrays],
                    ["split", "place", "text", "chunks", "modes"],
                )
