-- uses: sire_track_roi
SELECT * FROM sire_track_roi
