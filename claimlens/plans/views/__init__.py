"""Reporting views: the executive dashboard, investigation queue and customer 360."""
