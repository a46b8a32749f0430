"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

``classifier`` is the public API. ``sentences`` parses texts, ``kernel`` compares words with
Nystroem landmarks, ``landmarks`` selects those landmarks, and ``training`` fits the SVM.
"""
