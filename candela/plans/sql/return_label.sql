-- needs: return_labels
SELECT * FROM return_labels
