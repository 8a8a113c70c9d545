"""Preparing text corpora for language-model training.

Secret and personal-data scans, line-level and document-level
de-duplication, benchmark decontamination, fingerprints, text extraction
from HTML, archive conversion, quality and address filtering, collapsing of
repetitions, fill-in-the-middle rearrangement and sequence packing.
"""
