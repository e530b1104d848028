"""Jobs that apply corrections received after a yearly file is published."""
