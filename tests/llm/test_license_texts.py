"""Whole license texts are found with their regions filled in or left out, and not with a mandatory word changed."""

import re

import pytest

from stockpile.llm.license_templates import scan_text
from stockpile.llm.license_texts import LICENSE_TEXTS


def filled(template: str, holder: str, optional: bool) -> str:
    text = re.sub(r"\[\[(.*?)\]\]", r"\1" if optional else "", template)
    return re.sub(r"\{\d+\}", holder, text)


@pytest.mark.parametrize("label", LICENSE_TEXTS)
def test_license_texts(label):
    # Holders made up for the test.
    for holder, optional in (("Example", True), ("Example", False)):
        text = filled(LICENSE_TEXTS[label], holder, optional)
        assert label in scan_text(f"Some code. {text} More code.")[5].split(",")
        assert label in scan_text(re.sub(r"\s+", "\n * ", text.upper()))[5].split(",")
    words = filled(LICENSE_TEXTS[label], "Example", True).split()
    mandatory = [k for k, w in enumerate(filled(LICENSE_TEXTS[label], "@", False).split()) if "@" not in w]
    plain = filled(LICENSE_TEXTS[label], "Example", False).split()
    assert len(words) >= len(plain)
    for k in mandatory[:: max(1, len(mandatory) // 25)]:
        changed = [*plain[:k], "changed", *plain[k + 1 :]]
        assert label not in scan_text(" ".join(changed))[5].split(",")
