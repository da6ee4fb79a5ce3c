import pyarrow as pa

from pagestar.functions.html import PAGES_AT_ONCE, parse_batches, parse_page

# A made-up profile page with the quirks real pages have.
PROFILE = """<html><head><script>var t = "</p><b>1</b>";</script></head><body>
<h1> <span class="x mw-page-title-main">Ada&nbsp;Vale</span> </h1><!-- note -->
<div data-source="gender"><h3>Gender</h3><div> Female </div></div>
<div data-source="nation"><h3>Nation</h3><div><a>North</a>reach</div></div>
<div data-source="faction"><h3>Faction</h3><div><a>Red Fox</a> <a>Red Fox</a></div></div>
<div data-source="releaseDate"><h3>Released</h3><div>May 22, 2024<br>2 years ago</div></div>
<div data-source="gender"><div>second copy is ignored</div></div>
<p>unclosed paragraph <img src=x>
"""


def test_profile_fields():
    page = parse_page(PROFILE)
    assert page["h1_text"].strip() == "Ada Vale".strip()
    assert page["title_text"] == "Ada Vale"
    fields = {f["field_key"]: f for f in page["fields"]}
    assert fields["gender"]["value_text"] == " Female "
    assert fields["nation"]["value_text"] == "Northreach"
    assert fields["faction"]["value_text"] == "Red Fox Red Fox"
    assert fields["releaseDate"]["first_line"] == "May 22, 2024"
    assert [f["field_key"] for f in page["fields"]].count("gender") == 1


def test_first_line_keeps_leading_newline():
    page = parse_page('<div data-source="releaseDate"><div>\nMay 1, 2020</div></div>')
    assert page["fields"][0]["first_line"] == ""


def test_field_without_value_div():
    page = parse_page('<div data-source="gender"><span>x</span></div>')
    assert page["fields"][0]["value_text"] is None


def test_tables_skip_header_and_never_invent_tbody():
    html = ("<table><tr><td>no tbody</td></tr></table>"
            "<table><tbody><tr><th>H</th></tr><tr><td>a</td><td>b &amp; c</td></tr>"
            "<tr><td>d<!-- x --></td></tr></tbody></table>")
    page = parse_page(html)
    assert page["tables"] == [[["a", "b & c"], ["d"]]]


def test_truncated_page():
    page = parse_page('<h1>Cut <span>off')
    assert page["h1_text"] == "Cut off"
    assert parse_page(None)["fields"] == []


def test_cells_are_children_of_their_row():
    page = ("<table><tbody><tr><th>h</th></tr><tr><td>a<td>b</td></td><td>c</td></tr></tbody></table>")
    assert parse_page(page)["tables"] == [[["ab", "c"]]]


def test_few_pages_are_held_at_a_time():
    batch = pa.RecordBatch.from_pydict({"fetch_id": list(range(300)), "html": [f"<h1>{k}</h1>" for k in range(300)]})
    parts = list(parse_batches(iter([batch])))
    assert max(part.num_rows for part in parts) <= PAGES_AT_ONCE
    assert [(r["fetch_id"], r["h1_text"]) for part in parts for r in part.to_pylist()] == [(k, str(k)) for k in range(300)]
