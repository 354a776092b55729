"""Tests of rowcast. TEST_DATA_DIR names the folder that holds the sample tables."""
