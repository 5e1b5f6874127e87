"""DataFrame-in, DataFrame-out operators. They share these schemas:

    ratings       uid, iid, rating, ts
    interactions  uid, iid, ts, and optional tie-break columns
    edges         src, dst, weight            one row per edge, weight > 0
    items         iid
    pairs         in_item, out_item, label    1 for a link, 0 for a non-link
    walks         walk                        an array of item ids
    vectors       iid, vector
    centroids     cell, centroid
    index         iid, recs                   an array of item ids, best first
    requests      item, k

Item ids are strings that are compared and sorted bytewise.
"""
