"""Tests for delivering reports to chats. All tokens, chats and URLs are fake."""

import json
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest
from coilwatch.sources import chat
from tests.markets import at, make_rows, write_simple_market

TOKEN = "made-up-token"


def test_splits_long_messages_at_block_boundaries_without_losing_text():
    text = "".join(f"*block {index}*\nline\n\n" for index in range(50)) + "x" * 250
    parts = chat.split_message(text, limit=100)
    assert "".join(parts) == text
    assert all(0 < len(part) <= 100 and part.count("*") % 2 == 0 for part in parts)


def test_http_post_returns_status_code_on_http_error(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.full_url == f"https://chat.example/{TOKEN}/send"
        assert json.loads(request.data) == {"text": "₹"}
        raise HTTPError(request.full_url, 429, "slow down", {}, None)

    monkeypatch.setattr(chat, "urlopen", fake_urlopen)
    assert (
        chat.http_post("https://chat.example/{token}/send")(TOKEN, {"text": "₹"}) == 429
    )
