"""A stand-in for the upstream service, made up for the tests. It opens no connection."""

import json
import sys
from collections import Counter

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def page(records, link=None):
    return json.dumps({"meta": {"next_page_url": link}, "data": records})


class FakeService:
    """Gives each url's listed answers in turn, and the last one from then on."""

    def __init__(self, answers, unknown=(404, "not found")):
        self.answers = answers
        self.unknown = unknown
        self.calls = Counter()

    def __call__(self, url):
        answers = self.answers.get(url, [self.unknown])
        self.calls[url] += 1
        return answers[min(self.calls[url], len(answers)) - 1]


class LoggingService(FakeService):
    """Also notes each call in a file, which outlives the task. Asking for ``fatal`` ends the task."""

    def __init__(self, answers, log, fatal=None):
        super().__init__(answers)
        self.log, self.fatal = log, fatal

    def __call__(self, url):
        if url == self.fatal:
            raise RuntimeError("executor lost")
        with open(self.log, "a") as log:
            log.write(f"{url}\n")
        return super().__call__(url)
