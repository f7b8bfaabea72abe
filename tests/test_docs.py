import re
from pathlib import Path

from spokeflow.queries.catalog import all_queries

GUIDE = Path(__file__).resolve().parents[1] / "docs" / "queries.md"


def test_guide_has_one_section_per_query():
    sections = re.findall(
        r"^### (\w+)$", GUIDE.read_text(encoding="utf-8"), re.MULTILINE
    )
    assert sorted(sections) == sorted(all_queries())
