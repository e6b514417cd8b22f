"""Command-line interface with one subcommand per job, for use from a shell or scheduler."""

from __future__ import annotations

import argparse
import logging
import os
import sys
from collections.abc import Sequence
from reelmart.operators.keys import KeyViolationError
from reelmart.plans.ingestion import DeliveryError
from reelmart.plans.reporting import InvalidWindowError
from reelmart.plans.sql_reports import ReportError
from reelmart.session import start_session
from reelmart.sources.database import NoDatabaseError
from reelmart.sources.text_lines import UnclosedQuoteError

_EXPECTED_FAILURES = (
    DeliveryError,
    FileExistsError,
    FileNotFoundError,
    InvalidWindowError,
    KeyViolationError,
    NoDatabaseError,
    ReportError,
    UnclosedQuoteError,
)
