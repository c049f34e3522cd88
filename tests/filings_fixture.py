"""Hand-made filing texts for extraction tests.

The header, fund names and amounts below are made up for the tests.
"""

HEADER = """<SEC-HEADER>
<ACCEPTANCE-DATETIME>20141113101010
ACCESSION NUMBER:  0000001000-14-000001
CONFORMED SUBMISSION TYPE:  N-Q
CONFORMED PERIOD OF REPORT:  20140930
FILED AS OF DATE:  20141113
DATE AS OF CHANGE:  20141113
<SERIES>
<SERIES-ID>S000000001
<SERIES-NAME>Acme Growth Fund
<CLASS-CONTRACT>
<CLASS-CONTRACT-ID>C000000001
</CLASS-CONTRACT>
</SERIES>
<SERIES>
<SERIES-ID>S000000002
<SERIES-NAME>Acme S&P Fund
<CLASS-CONTRACT>
<CLASS-CONTRACT-ID>C000000002
</CLASS-CONTRACT>
</SERIES>
</SEC-HEADER>
"""


def row(*cells: str) -> str:
    return "<table><tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr></table>"


# (case name, body, expected series 1, expected series 2)
NQ_CASES = [
    ("plain", "<p>Acme Growth Fund</p>" + row("NET ASSETS", "$", "1,234,567"), 1234567.0, None),
    ("two funds and an entity",
     "<p>Acme Growth Fund</p>" + row("Net Assets", "1,000") + "<p>Acme S&amp;P Fund</p>" + row("Net Assets", "2,000"),
     1000.0, 2000.0),
    ("first word differs", "<p>Acme&reg; Growth Fund</p>" + row("Net Assets", "3,000"), 3000.0, None),
    ("third occurrence",
     "<p>Name of Fund: Acme Growth Fund</p>" + row("Net Assets", "9,999") + "<p>Acme Growth Fund</p>"
     + row("Net Assets", "4,000"), 4000.0, None),
    ("skipped labels",
     "<p>Acme Growth Fund</p>" + row("Percentage of Net Assets", "9,999")
     + row("Percentages shown are based on Net Assets", "8,888") + row("Net Assets", "5,000"), 5000.0, None),
    ("cents", "<p>Acme Growth Fund</p>" + row("Net Assets", "$1,234.56"), 123456.0, None),
    ("markup in the cell", "<p>Acme Growth Fund</p>" + row("Net Assets", "<b>6</b>,000"), 6000.0, None),
    ("no comma", "<p>Acme Growth Fund</p>" + row("Net Assets", "950"), None, None),
    ("tenth cell", "<p>Acme Growth Fund</p>" + row("Net Assets", *(["x"] * 9), "7,000"), 7000.0, None),
    ("eleventh cell", "<p>Acme Growth Fund</p>" + row("Net Assets", *(["x"] * 10), "7,000"), None, None),
    ("tenth label", "<p>Acme Growth Fund</p>" + "<p>percentage of net assets</p>" * 9 + row("Net Assets", "8,000"),
     8000.0, None),
    ("eleventh label", "<p>Acme Growth Fund</p>" + "<p>percentage of net assets</p>" * 10
     + row("Net Assets", "8,000"), None, None),
]
