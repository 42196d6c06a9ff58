"""Report subjects, which transform raw run files into facts, results, rejects and report files.

Subjects define the DataFrames, and :mod:`landledger.jobs.reports` writes them. Each report file
name is prefixed with the keyword of the page that displays it.
"""

from landledger.jobs.subjects.area import Area
from landledger.jobs.subjects.emissions import Emissions
from landledger.jobs.subjects.money import Money
from landledger.jobs.subjects.production import Production
from landledger.jobs.subjects.transition import Transition
from landledger.jobs.subjects.water import Water

SUBJECTS = {
    subject.name: subject
    for subject in (Production, Money, Area, Transition, Emissions, Water)
}
