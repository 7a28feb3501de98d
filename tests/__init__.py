"""Tests for clustermill."""
