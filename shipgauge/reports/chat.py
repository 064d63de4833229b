"""HTTP client for language models served by a chat-completions endpoint."""

import json
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from http import HTTPStatus
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.request import Request, urlopen

MAX_ANSWER_TOKENS = 400
TIMEOUT_SECONDS = 120
BACKOFF_SECONDS = (0, 5, 30)
MAX_CONCURRENT_REQUESTS = 8
FATAL_STATUSES = (HTTPStatus.UNAUTHORIZED, HTTPStatus.FORBIDDEN, HTTPStatus.NOT_FOUND)
RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


def create_chat_model(
    url: str, name: str, api_key_env_var: str | None = None
) -> Callable:
    """Create a model loader for ``executive_summaries``.

    The API key is read from the executors' environment, so it never appears in a query plan or log.
    Rate limits, server errors, timeouts and malformed responses are retried; a prompt that exhausts
    its retries yields ``None``. Only errors that would affect every prompt, such as an invalid API
    key, fail the task.
    """

    def complete_prompt(prompt: str) -> str | None:
        messages = [{"role": "user", "content": prompt}]
        body = {"model": name, "messages": messages, "max_tokens": MAX_ANSWER_TOKENS}
        request = Request(
            url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if api_key_env_var:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[api_key_env_var]}"
            )
        for delay in BACKOFF_SECONDS:
            sleep(delay)
            try:
                with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
                    content = json.load(response)["choices"][0]["message"]["content"]
            except HTTPError as error:
                if error.code in FATAL_STATUSES:
                    raise RuntimeError(
                        f"the model endpoint answered {error.code}"
                    ) from error
                if error.code < 500 and error.code not in RETRYABLE_STATUSES:
                    return None
            except (OSError, HTTPException, ValueError, LookupError, TypeError):
                continue
            else:
                if isinstance(content, str):
                    return content
        return None

    def complete_batch(prompts: list[str]) -> list[str | None]:
        with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
            return list(pool.map(complete_prompt, prompts))

    return lambda: complete_batch
