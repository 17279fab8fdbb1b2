"""A/B test analysis for an online shop: split validation and conversion significance tests.

The reports take ``records``: the union of the shop's four exports, labelled by ``record_kind``.
"""
