"""An exact Jaccard similarity join of documents on their word shingles.

``join`` is the public API. ``cells`` uses the corpus's posting lists to co-locate each candidate
pair in one task, and ``divide_skip`` runs the T-occurrence search within that task.
"""
