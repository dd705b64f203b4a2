"""LLM labeller backed by a chat-completions endpoint."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from tonemill.functions.labels import CLASS_NAMES
from tonemill.operators.pacing import retry_after
from tonemill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

INSTRUCTION = "Classify the sentiment of the user's post. Reply in JSON, with a short reason in `str`."

REPLY_SCHEMA = {
    "type": "object",
    "properties": {
        "str": {"type": "string"},
        "sentiment": {"type": "string", "enum": list(CLASS_NAMES)},
    },
    "required": ["str", "sentiment"],
    "additionalProperties": False,
}

HTTP_OK = 200

_HTTP_TOO_MANY_REQUESTS = 429
# These statuses indicate an invalid URL or API key, so no request can succeed.
_CONFIG_ERROR_STATUSES = (401, 403, 404)


class Reply(NamedTuple):
    """The result of a request. `status_code` is None on a timeout or connection error. `retry_after` is in seconds."""

    status_code: int | None
    reply: str | None = None
    retry_after: float | None = None

    def shows_trouble(self) -> bool:
        """Return whether the service failed or is rate limiting, as opposed to rejecting this particular input."""
        return (
            self.status_code is None
            or self.status_code == _HTTP_TOO_MANY_REQUESTS
            or self.status_code >= 500
        )


@dataclass(frozen=True)
class ChatLabeler:
    """Callable that sends a text to the model and returns a `Reply`. An invalid URL or API key raises an error.

    The API key is read on each executor from the environment variable named by `key_variable`, so it is never
    serialized with a task or logged. Pass `send` to override the HTTP client.
    """

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 60.0
    send: Callable = urlopen

    def __call__(self, text: str) -> Reply:
        body = {
            "model": self.model,
            "messages": [
                {"role": "system", "content": INSTRUCTION},
                {"role": "user", "content": text},
            ],
            "response_format": {
                "type": "json_schema",
                "json_schema": {"name": "label", "schema": REPLY_SCHEMA},
            },
        }
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        request = Request(self.url, json.dumps(body).encode(), headers)
        try:
            with self.send(request, timeout=self.timeout_seconds) as response:
                return Reply(
                    HTTP_OK, json.load(response)["choices"][0]["message"]["content"]
                )
        except HTTPError as error:
            if error.code in _CONFIG_ERROR_STATUSES:
                raise
            return Reply(error.code, retry_after=retry_after(error.headers))
        except (OSError, HTTPException):
            return Reply(None)
        except (ValueError, LookupError, TypeError):
            # The request succeeded, but the response body is malformed or has no message.
            return Reply(HTTP_OK)
