"""Licence detection using a paragraph classifier whose findings are confirmed against templates.

``scan`` is the public API, ``model`` defines the classifier, and ``notices`` holds training data.
"""
