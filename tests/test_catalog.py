"""Tests that the README stays in sync with the catalog."""

import re
from pathlib import Path

from tallyweir import catalog

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
README_CATALOG_SECTION = README.partition("## What is there")[2].partition(
    "## How it scales"
)[0]


def test_readme_queries_match_catalog():
    assert (
        set(re.findall(r"^\| `(\w+)`", README_CATALOG_SECTION, re.MULTILINE))
        == catalog.discover_queries().keys()
    )


def test_readme_jobs_exist_in_catalog():
    documented_jobs = set(
        re.findall(r"`(\w+)` \|$", README_CATALOG_SECTION, re.MULTILINE)
    )
    assert documented_jobs and documented_jobs <= catalog.discover_jobs().keys()
