"""HTTP client for calling the statistics service from executor tasks."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

REDACTED = "[service key]"


def get_text(url: str, timeout_seconds: float) -> str:
    """Fetch ``url`` and return the response body decoded as UTF-8."""
    with urlopen(url, timeout=timeout_seconds) as response:
        return response.read().decode()


@dataclass(frozen=True)
class ApiClient:
    """Adds the service key to requests and redacts it from responses."""

    service_key: str = field(repr=False)
    timeout_seconds: float
    retry_pauses: Sequence[float]
    transport: Callable[[str, float], str] = get_text

    def get(self, address: str, params: Mapping[str, str]) -> str | None:
        """Return the response body, or None if all attempts fail. Logs the error code or type, never the full URL."""
        url = f"{address}?{urlencode({'serviceKey': self.service_key, **params})}"
        for delay in (0, *self.retry_pauses):
            time.sleep(delay)
            try:
                body = self.transport(url, self.timeout_seconds)
            except (OSError, HTTPException, ValueError) as error:
                error_code = getattr(error, "code", type(error).__name__)
                logging.getLogger(__name__).warning(
                    "a request to %s failed: %s", address, error_code
                )
                continue
            return body.replace(self.service_key, REDACTED).replace(
                quote_plus(self.service_key), REDACTED
            )
        return None
