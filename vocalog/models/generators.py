"""Text generators backed by language models served over HTTP."""

import json
import urllib.request
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from vocalog.operators.generation import (
    GenerationConfig,
    Generator,
    GenerationRequest,
    SamplingParams,
)

_TIMEOUT_SECONDS = 120


def post_json(url: str, body: Mapping) -> Mapping:
    request = urllib.request.Request(
        url, json.dumps(body).encode(), {"Content-Type": "application/json"}
    )
    with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return json.load(response)


def create_endpoint_generation(
    urls: Sequence[str],
    model: str,
    sampling: SamplingParams = SamplingParams(),
    max_parallel_requests: int = 500,
    requests_per_task: int = 20,
    post: Callable[[str, Mapping], Mapping] = post_json,
) -> GenerationConfig:
    """Create a generation config that sends one request per row to chat-completion endpoints.

    Requests are load-balanced across the endpoints by key, and retries fail over to the next endpoint.
    Cluster-wide concurrency is limited to `max_parallel_requests`. Pass a custom `post` to add credentials.
    """
    if not urls:
        raise ValueError("At least one endpoint is needed")

    def create_generator() -> Generator:
        attempts = Counter()

        def send_request(request: GenerationRequest) -> str:
            body = {
                "model": model,
                "messages": request.messages,
                "temperature": request.sampling.temperature,
                "max_tokens": request.sampling.max_new_tokens,
            }
            attempts[request.key] += 1
            url = urls[
                (int.from_bytes(request.key) + attempts[request.key]) % len(urls)
            ]
            text = post(url, body)["choices"][0]["message"]["content"]
            del attempts[request.key]
            return text

        return lambda requests: [send_request(request) for request in requests]

    threads = min(requests_per_task, max_parallel_requests)
    return GenerationConfig(
        create_generator,
        model,
        sampling,
        batch_size=1,
        threads=threads,
        max_tasks=max_parallel_requests // threads,
    )
