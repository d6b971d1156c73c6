"""Tests for importing OSM XML written by other tools. All sample files and corruptions are synthetic."""

import json
import random
from uuid import UUID
from xml.etree import ElementTree

import pytest

from tests.comparing import assert_same_rows, collect_rows, settings
from waymesh.__main__ import run
from waymesh.sources.osm_import import import_osm, read_any_osm_xml
from waymesh.sources.stores import FolderStore
from waymesh.sources.xml_chunks import xml_chunks

EDITED_OSM_XML = """<?xml version='1.0' encoding='{encoding}'?>
<!DOCTYPE osm><!-- <node id="90" lat="0" lon="0"/> -->
<osm generator='an editor' version = '0.6'><bounds minlat="1"/>
<way id='-2'><tag v='a &amp; "b" >&#10;é' k='name'/><nd ref="1"/><nd
   ref='404'></nd><nd ref="2"/><nd ref="404"/><nd ref="1" /><nd ref="4"/></way>
<relation id="1"><member type="way" ref="-2" role=""/><tag k="type" v="route"/></relation>
<node lon="2.50" id="1" lat='48'><tag k="ref" v=""/></node><node id="2" lat="9" lon="9"/>
<note><![CDATA[ <way id="91"> <!-- ]]></note><?editor <node id="92"> ?>
<node id="2" lat="-4.8E1" lon="3"></node><node id="4" lat="1" lon="1" action="delete"><tag k="a" v="b"/></node>
<way id="3"><nd ref="2"/></way><way id="9223372036854775807"/><way id="5" visible="false"/>
</osm >
<!-- the end -->
"""
WAYS = [
    (-2, "LINESTRING(2.50 48,3 -4.8E1,2.50 48)", r'{"name":"a & \"b\" >\né"}', 3),
    (3, "POINT(3 -4.8E1)", "{}", 0),
    (2**63 - 1, None, "{}", 0),
]


def use_small_splits(spark, split_bytes, batch_rows=3):
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 4,
    }
    return settings(
        spark, split_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    )


@pytest.mark.parametrize(
    "split_bytes, encoding",
    [(17, "UTF-8"), (101, "ISO-8859-1"), (1 << 27, "UTF-8-SIG")],
)
def test_imports_arbitrarily_formatted_xml_into_raw_tables(
    spark, tmp_path, split_bytes, encoding
):
    (tmp_path / "edited.osm").write_text(
        EDITED_OSM_XML.format(encoding=encoding.removesuffix("-SIG")), encoding
    )
    store = FolderStore(spark, tmp_path)
    with use_small_splits(spark, split_bytes):
        assert import_osm(str(tmp_path / "edited.osm"), store, "ways", "points") == (
            3,
            1,
            3,
            1,
        )
    assert_same_rows(store.load("ways").drop("arc_uuid"), WAYS)
    assert len({UUID(row.arc_uuid) for row in store.load("ways").collect()}) == 3
    assert collect_rows(store.load("points")) == [(1, "POINT(2.50 48)", '{"ref":""}')]


def test_chunks_cover_file_and_never_start_inside_comment_cdata_or_pi(spark, tmp_path):
    rng = random.Random(1)

    def make_ignored_section():
        opener, closer = rng.choice(
            [("<!--", "-->"), ("<![CDATA[", "]]>"), ("<?tool ", "?>")]
        )
        delimiters = [
            token
            for token in ("<!-- ", "<![CDATA[", "<?a ", "]]>", "?>", "-->")
            if closer[0] not in token
        ]
        return f"{opener}{' '.join(rng.choices(['<node id="0"/>', '<way ', *delimiters], k=12))} {closer}"

    elements = (
        f'<node id="{id_}" lon="1" lat="2"><tag k="n" v="{id_}"/></node>{make_ignored_section()}'
        for id_ in range(1, 120)
    )
    (path := tmp_path / "noted.osm").write_text(
        f'<osm version="0.6">{"".join(elements)}</osm>'
    )
    with use_small_splits(spark, 307, batch_rows=11):
        chunks = (
            xml_chunks(spark, str(path), ["node", "way"]).orderBy("place").collect()
        )
        parsed_df = read_any_osm_xml(spark, str(path))
    assert (
        len(chunks) > 20
        and b"".join(chunk.text for chunk in chunks) == path.read_bytes()
    )
    expected = [
        (int(node.get("id")), {"n": node[0].get("v")})
        for node in ElementTree.parse(path).getroot()
    ]
    assert_same_rows(
        (
            (id_, json.loads(tags))
            for id_, tags in collect_rows(parsed_df.select("id", "tags"))
        ),
        expected,
    )


CORRUPTIONS = {
    "empty": lambda text: "",
    "no markup": lambda text: "just words",
    "cut short": lambda text: text[: text.index("</osm")],
    "unclosed": lambda text: text.replace("</way>", "", 1),
    "wrong closer": lambda text: text.replace("</nd>", "</tag>"),
    "bare ampersand": lambda text: text.replace("&amp;", "&"),
    "open comment": lambda text: text.replace("<note>", "<!-- <note>"),
    "second root": lambda text: text.replace('<way id="3">', '</osm><osm><way id="3">'),
    "after the root": lambda text: text + '<node id="7" lat="1" lon="1"/>',
    "another root": lambda text: text.replace("osm", "osmChange"),
    "no number": lambda text: text.replace('ref="2"', 'ref="two"'),
}
