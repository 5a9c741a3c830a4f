"""A fixed-size thread pool that sends alerts with a per-send timeout."""

import time
from collections import defaultdict, deque
from collections.abc import Callable, Sequence
from queue import Empty, SimpleQueue
from threading import Thread

# Takes the topic, the UTF-8 encoded message and the alert ID, and raises on failure.
# Must be thread-safe, as it is called concurrently.
Sender = Callable[[str | None, bytes, str], object]
Alert = tuple[str | None, bytes, str]

N_THREADS = 32


class SendPool:
    """Thread pool allowing one in-flight send per topic, so a hung topic blocks only one thread.

    When a send times out, the topic's remaining alerts fail without being attempted for as long
    as that send hangs. Workers are daemon threads, so a hung send does not block process exit.
    """

    def __init__(
        self, sender: Sender, timeout: float, n_threads: int = N_THREADS
    ) -> None:
        self._sender = sender
        self._timeout = timeout
        self._n_threads = n_threads
        self._requests: SimpleQueue[Alert | None] = SimpleQueue()
        self._answers: SimpleQueue[tuple[str | None, str | None]] = SimpleQueue()
        self._hanging: set[str | None] = set()
        for _ in range(n_threads):
            Thread(target=self._serve, daemon=True).start()

    def send_all(self, alerts: Sequence[Alert]) -> list[str | None]:
        """Send the alerts and return an error message for each, or None on success."""
        errors: list[str | None] = ["not tried while an earlier send hangs"] * len(
            alerts
        )
        pending: dict[str | None, deque[int]] = defaultdict(deque)
        for i, (topic, _, _) in enumerate(alerts):
            pending[topic].append(i)
        while not self._answers.empty():
            self._hanging.remove(self._answers.get()[0])
        ready_topics = deque(topic for topic in pending if topic not in self._hanging)
        deadlines: dict[str | None, float] = {}

        while True:
            while (
                ready_topics and len(deadlines) + len(self._hanging) < self._n_threads
            ):
                topic = ready_topics.popleft()
                deadlines[topic] = time.monotonic() + self._timeout
                self._requests.put(alerts[pending[topic][0]])
            if not deadlines:
                return errors
            oldest_topic, deadline = next(iter(deadlines.items()))
            try:
                topic, error = self._answers.get(
                    timeout=max(0.0, deadline - time.monotonic())
                )
            except Empty:
                errors[pending[oldest_topic][0]] = (
                    f"no answer within {self._timeout:g} s"
                )
                self._hanging.add(oldest_topic)
                del deadlines[oldest_topic]
                continue
            if topic in self._hanging:
                self._hanging.remove(topic)
                continue
            del deadlines[topic]
            errors[pending[topic].popleft()] = error
            if pending[topic]:
                ready_topics.append(topic)

    def close(self) -> None:
        """Signal each worker thread to exit once it is idle."""
        for _ in range(self._n_threads):
            self._requests.put(None)

    def _serve(self) -> None:
        while (alert := self._requests.get()) is not None:
            try:
                self._sender(*alert)
            except Exception as error:
                self._answers.put((alert[0], f"{type(error).__name__}: {error}"))
            else:
                self._answers.put((alert[0], None))
