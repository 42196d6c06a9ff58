"""Tests for embedding data files in pages. The HTML is synthetic, and some is deliberately malformed."""

import pytest

from landledger.jobs.embed import embed_report_data
from landledger.sinks.pages import split_page
from landledger.storage.editions import read_published
from tests.helpers import (
    current_snapshot_folder,
    collect_sorted_rows,
    write_tables,
    write_tree,
)

STALE_DATA_HTML = '<div id="data_csv"><div></div><pre id="old_csv">1</pre></div>'


@pytest.mark.parametrize(
    ("head", "tail"),
    [
        (
            '<div class="content"><div><div></div></div></div>',
            '<div class="content"></div>',
        ),
        ("é\r\n<DIV id=a\nCLASS=content>😀\n</DIV >", "\r\n"),
        ("<div title=\"a>b\" class='content'><!-- </div> --></div>", "<p>"),
        (
            '<!-- <div class="content"> --><div class="content"><script>"</div>"</script></div>',
            "",
        ),
        ('<![odd]><div class="content"><![ </div> ]></div>', ""),
        ('<div class="content wide"><div class="content">a &amp b < c</div>', "</div>"),
    ],
)
def test_page_is_split_after_first_content_div(head, tail):
    assert split_page(head + tail) == (head, tail)
    assert split_page(STALE_DATA_HTML + head + STALE_DATA_HTML + tail) == (head, tail)


@pytest.mark.parametrize(
    "page",
    [
        None,
        "",
        '<p class="content"></p>',
        '<div data-class="content"></div>',
        '<div id="data_csv"><div class="content"></div></div>',
    ],
)
def test_page_without_content_div_is_not_split(page):
    assert split_page(page) == (None, None)


def test_unclosed_content_div_is_closed_at_end_of_body():
    unclosed_html = '<body><div class="content"><div>a'
    assert split_page(f"{unclosed_html}</body>") == (
        f"{unclosed_html}</div></div>",
        "</body>",
    )
    assert split_page(unclosed_html) == (f"{unclosed_html}</div></div>", "")
    assert split_page(f"{unclosed_html}<script>") == (
        f"{unclosed_html}<script></script></div></div>",
        "",
    )


def test_embed_preserves_page_content_and_is_idempotent(spark, tmp_path):
    data_files = {
        "1/data/area_a.v2.csv": "\nyear,<b> &amp;\r\n",
        "1/data/area.html": "-",
        "1/area/x.csv": "-",
    }
    page = f'<html>\r\n<div class="content">é<br></div>\n{STALE_DATA_HTML}<script>1 < 2</script></html>'
    expected = (
        '<html>\r\n<div class="content">é<br></div><div id="data_csv" style="display: none;">'
        '<pre id="area_a_csv" data-file-id="%d"><!---->\nyear,&lt;b&gt; &amp;amp;&#13;\n</pre>'
        "</div>\n<script>1 < 2</script></html>"
    )
    for attempt in ("first", "second"):
        sites_dir = write_tree(
            tmp_path / attempt, {"1/pages/area change.html": page, **data_files}
        )
        (block,) = embed_report_data(spark, sites_dir, str(tmp_path / "out")).collect()
        output_path = (
            current_snapshot_folder(spark, tmp_path / "out")
            / "sites/site_id=1/pages/area change.html"
        )
        page = output_path.read_bytes().decode()
        assert page == expected % block.data_file_id
        assert block.block_text == data_files["1/data/area_a.v2.csv"]


def test_skipped_pages_are_reported_and_invalid_paths_stay_inside_output_dir(
    spark, tmp_path
):
    long_text = "1,2\n" * 600_000
    site_files = [
        (1, 9, "a.html", "area", None),
        (2, 9, "b.html", "area", "<p>"),
        (3, 9, "../../../c.html", "area", '<div class="content"></div>'),
        (4, 9, "area.csv", None, long_text),
        (5, 9, "twice.html", "water", '<div class="content"></div>'),
        (6, 9, "twice.html", "water", '<div class="content"></div>'),
        (7, 9, "é" * 200, "water", '<div class="content"></div>'),
    ]
    data_dir = write_tables(tmp_path / "in", site_files=site_files)
    blocks = embed_report_data(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(blocks, "page_id", "block_text") == [(3, long_text)]
    skipped_df = read_published(spark, str(tmp_path / "out"), "skipped_pages")
    assert collect_sorted_rows(skipped_df, "page_id", "reason") == [
        (1, "no_text"),
        (2, "no_content_div"),
    ]
    site_dir = current_snapshot_folder(spark, tmp_path / "out") / "sites/site_id=9"
    renamed_paths = [
        site_dir / f"renamed_pages/{page_id}.html" for page_id in (3, 6, 7)
    ]
    assert sorted(tmp_path.rglob("*.html")) == [*renamed_paths, site_dir / "twice.html"]
    renamed_df = read_published(spark, str(tmp_path / "out"), "renamed_pages")
    assert collect_sorted_rows(renamed_df, "reason", "path") == [
        ("name_too_long", "site_id=9/renamed_pages/7.html"),
        ("path_taken", "site_id=9/renamed_pages/6.html"),
        ("unsafe_path", "site_id=9/renamed_pages/3.html"),
    ]
