"""Tests for talkmill. All users, conversations and files in the test data are synthetic."""
