"""Tests for the hosted chat model client. The URL, token and responses are fake; no network requests are made."""

import io
import json
from unittest import mock
from urllib.error import HTTPError

import pytest

from tests.comparing import assert_tables_equal, collect_sorted_rows
from tillfold.models.chat import ChatModel
from tillfold.plans.posts import model_written_posts
from tillfold.plans.steps.posts import content_bundle

URL = "https://model.invalid/chat"


def make_chat_response(text, finish_reason="stop"):
    return json.dumps(
        {"choices": [{"message": {"content": text}, "finish_reason": finish_reason}]}
    )


@pytest.fixture
def server():
    with mock.patch("urllib.request.urlopen") as urlopen, mock.patch("time.sleep"):
        yield urlopen


def make_http_error(code):
    return HTTPError(URL, code, "refused", None, None)


def test_retries_transient_http_errors(server, monkeypatch):
    monkeypatch.setenv("MADE_UP_TOKEN", "not-a-secret")
    server.side_effect = [
        make_http_error(429),
        make_http_error(503),
        io.StringIO(make_chat_response("Pie today!")),
    ]

    assert ChatModel(URL, "small", "MADE_UP_TOKEN")("Write about pie") == "Pie today!"

    [request] = server.call_args.args
    assert request.get_header("Authorization") == "Bearer not-a-secret"
    assert json.loads(request.data) == {
        "model": "small",
        "max_tokens": 512,
        "messages": [{"role": "user", "content": "Write about pie"}],
    }


@pytest.mark.parametrize("code, calls", [(401, 1), (500, 3)])
def test_raises_http_error_when_not_retryable_or_retries_exhausted(server, code, calls):
    server.side_effect = make_http_error(code)
    with pytest.raises(HTTPError):
        ChatModel(URL, "small")("Write")
    assert server.call_count == calls


def test_retries_timeout_and_connection_reset(server):
    server.side_effect = [
        TimeoutError(),
        ConnectionResetError(),
        io.StringIO(make_chat_response("Pie today!")),
    ]
    assert ChatModel(URL, "small")("Write") == "Pie today!"


def test_max_tokens_is_configurable(spark):
    session = spark.newSession()
    for name, value in {"url": URL, "name": "small", "maxTokens": 900}.items():
        session.conf.set(f"spark.tillfold.model.{name}", value)
    assert ChatModel.from_settings(session).max_tokens == 900


def test_discards_overlong_and_truncated_responses(server):
    responses = [
        make_chat_response("word " * 150),
        make_chat_response("word " * 151),
        make_chat_response("Pie to", "length"),
    ]
    server.side_effect = map(io.StringIO, responses)
    assert [bool(ChatModel(URL, "small")("Write")) for _ in responses] == [
        True,
        False,
        False,
    ]


def test_posts_fall_back_to_templates_until_model_is_configured(
    spark, tmp_path, awkward_dir, caplog
):
    session = spark.newSession()
    output_dir = str(tmp_path / "out")
    fallback_df = model_written_posts(session, awkward_dir, output_dir)
    assert_tables_equal(
        fallback_df.filter("origin = 'template'").drop("origin"),
        content_bundle(session, awkward_dir),
    )
    assert "No language model is set" in caplog.text

    (tmp_path / "reply.json").write_text(make_chat_response("Pie today!"))
    session.conf.set("spark.tillfold.model.url", (tmp_path / "reply.json").as_uri())
    session.conf.set("spark.tillfold.model.name", "small")
    generated_df = model_written_posts(session, awkward_dir, output_dir)
    origins_df = generated_df.selectExpr(
        "item_name IS NULL", "origin", "text = 'Pie today!'"
    ).distinct()
    assert collect_sorted_rows(origins_df) == [
        (False, "model", True),
        (True, "template", False),
    ]
