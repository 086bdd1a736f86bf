"""Fitting, tuning, saving and applying decision trees and random forests."""
