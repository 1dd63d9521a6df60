-- same as: violation_quarantine
