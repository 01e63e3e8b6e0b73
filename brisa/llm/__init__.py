"""Operators for building language-model training corpora.

Functions that run in Python workers are pickled with the task, so executors
do not need this package installed.
"""

from brisa.session import ship_with_tasks

ship_with_tasks(__name__)
