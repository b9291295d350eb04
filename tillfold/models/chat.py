"""Text generation client for a hosted language model."""

import json
import os
import sys
import time
from dataclasses import dataclass
from http.client import HTTPException
from urllib import error, request

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ChatModel:
    """Client for a chat-completions endpoint, as exposed by open-source model servers.

    Attributes:
        url: Endpoint that prompts are posted to.
        name: Name of the model to request.
        token_variable: Executor environment variable holding the bearer token, if one is
            required. Only the variable name is serialized with the job.
        max_words: Word limit. Longer responses are discarded, since a truncated post reads badly.
        max_tokens: Server-side token limit. Responses truncated at this limit are also discarded.
        attempts: Maximum attempts on rate limiting, server errors, timeouts or connection errors.
    """

    url: str
    name: str
    token_variable: str | None = None
    max_words: int = 150
    max_tokens: int = 512
    attempts: int = 3
    timeout_seconds: float = 60

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "ChatModel | None":
        """The model in ``spark.tillfold.model.url`` and ``.name``, if any.

        ``.tokenVariable`` and ``.maxTokens`` are optional.
        """
        prefix = "spark.tillfold.model"
        if not (url := spark.conf.get(f"{prefix}.url", None)):
            return None
        return cls(
            url,
            spark.conf.get(f"{prefix}.name"),
            spark.conf.get(f"{prefix}.tokenVariable", None),
            max_tokens=int(spark.conf.get(f"{prefix}.maxTokens", str(cls.max_tokens))),
        )

    def __call__(self, prompt: str) -> str | None:
        """Return the post generated for a prompt, or None if it exceeds a length limit."""
        messages = [{"role": "user", "content": prompt}]
        response = self._post(
            {"model": self.name, "max_tokens": self.max_tokens, "messages": messages}
        )
        choice = response["choices"][0]
        text = choice["message"]["content"] or ""
        within_limits = (
            choice.get("finish_reason") != "length"
            and len(text.split()) <= self.max_words
        )
        return text if within_limits else None

    def _post(self, body: dict, attempt: int = 1) -> dict:
        req = request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.token_variable:
            req.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.token_variable]}"
            )
        try:
            with request.urlopen(req, timeout=self.timeout_seconds) as response:
                return json.load(response)
        except error.HTTPError as exc:
            if attempt >= self.attempts or (exc.code != 429 and exc.code < 500):
                raise
        except (OSError, HTTPException):
            if attempt >= self.attempts:
                raise
        time.sleep(2**attempt)
        return self._post(body, attempt + 1)
